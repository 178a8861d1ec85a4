import numpy as np
import pytest

from nearwise.llm import count_tokens, list_token_files
from tests.llm.samples import with_conflicting_columns

SEPARATOR = 256
DOC_LENGTHS_BY_FILE = {
    "a b.bin": [3, 0, 0, 9000, 1, *range(200)],
    "c.bin": [0],
    "empty.bin": [],
}


def write(path, lengths, dtype, tail=b""):
    # Adjacent token IDs 0 and 1 contain the separator's bytes at an unaligned offset, which must not match.
    tokens = [
        token for length in lengths for token in [*np.arange(length) % 2, SEPARATOR]
    ]
    path.write_bytes(np.array(tokens, dtype).tobytes() + tail)


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 3), ("<u4", 100), (">i4", 1 << 22)]
)
def test_document_lengths_round_trip_at_any_block_size(
    spark, tmp_path, dtype, block_tokens
):
    for name, lengths in DOC_LENGTHS_BY_FILE.items():
        write(tmp_path / name, lengths, dtype)
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)),
        SEPARATOR,
        dtype=dtype,
        block_tokens=block_tokens,
    )
    expected = [
        (n, sum(doc_lengths[:n]) + n, doc_lengths[n], True)
        for doc_lengths in DOC_LENGTHS_BY_FILE.values()
        for n in range(len(doc_lengths))
    ]
    assert (
        list(map(tuple, counts_df.orderBy("path", "doc_no").drop("path").collect()))
        == expected
    )


def test_handles_unterminated_document_and_edge_case_rows(spark, tmp_path):
    write(path := tmp_path / "cut.bin", [2], "<u2", tail=b"\7" * 11)
    rows = [
        (path.as_uri(), 17),
        (path.as_uri(), 17),
        (None, 5),
        ("missing", None),
        ("empty", 0),
    ]
    files_df = with_conflicting_columns(
        spark.createDataFrame(rows, "path string, length long")
    )
    counts_df = (
        count_tokens(files_df, SEPARATOR, block_tokens=2).orderBy("doc_no").drop("path")
    )
    assert list(map(tuple, counts_df.collect())) == [(0, 0, 2, True), (1, 3, 5, False)]
    assert count_tokens(files_df.limit(0), SEPARATOR).count() == 0


def test_rejects_separator_outside_dtype_range(spark):
    with pytest.raises(ValueError):
        count_tokens(spark.createDataFrame([], "path string, length long"), 70_000)
