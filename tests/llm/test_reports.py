import html
import re

import duckdb
import pytest

import corpus_pipeline
from nearwise.llm import reports, reports_sql
from nearwise.llm.corpus import read_corpus
from tests.llm.samples import generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def tables(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    return connection


@pytest.mark.parametrize(
    "name", ["embedding_neighbors", "near_duplicate_groups", "benchmark_leaks"]
)
def test_report_matches_reference_sql(spark, sample_dir, tables, name):
    report = getattr(reports, name)(spark, sample_dir)
    expected = tables.sql(getattr(reports_sql, name.upper()))
    assert report.columns == expected.columns
    assert sorted(map(tuple, report.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    ("report", "label"),
    [(reports.toxicity_scores, "toxic"), (reports.quality_scores, "quality")],
)
def test_predicts_held_out_labels(spark, sample_dir, tables, report, label):
    true_labels = dict(tables.sql(f"SELECT doc_id, {label} FROM labels").fetchall())
    held_out = [
        row
        for row in report(spark, sample_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        sum(row.predicted == true_labels[row.doc_id] for row in held_out)
        >= 0.95 * len(held_out)
        > 0
    )


def test_page_texts_match_article_content(spark, sample_dir, tables):
    def extract_article_text(markup):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = tables.sql("SELECT page_id, html FROM pages").fetchall()
    expected = {page_id: extract_article_text(markup) for page_id, markup in pages}
    assert {
        row.page_id: row.text for row in reports.page_texts(spark, sample_dir).collect()
    } == expected


def test_each_pipeline_stage_transforms_the_corpus(spark, sample_dir, tmp_path):
    docs = read_corpus(spark, sample_dir)
    schema = docs.schema
    texts_by_stage = [[row.text for row in docs.collect()]]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        texts_by_stage.append([row.text for row in docs.collect()])
    raw, filtered, deduplicated, decontaminated, redacted, mixed = texts_by_stage
    benchmark_items = [
        row.text for row in read_corpus(spark, sample_dir, "benchmark").collect()
    ]
    assert (
        len(raw)
        > len(filtered)
        > len(deduplicated)
        == len(set(deduplicated))
        > len(decontaminated)
        == len(redacted)
        > 0.6 * len(raw)
    )
    assert not any(item in text for item in benchmark_items for text in decontaminated)
    assert re.search("[0-9a-f]{24}", " ".join(decontaminated)) and not re.search(
        "[0-9a-f]{24}", " ".join(redacted)
    )
    assert len(" ".join(mixed).split()) == pytest.approx(
        1.5 * len(" ".join(redacted).split()), rel=0.02
    )


@pytest.mark.parametrize("rows", [100, 0])
def test_pipeline_handles_edge_case_rows_extra_columns_and_empty_tables(
    spark, tmp_path, rows
):
    texts = [generate_text(seed, 80) for seed in range(6)]
    edge_case_rows = [
        (1, None, None),
        (2, "", "a"),
        (None, texts[0], "a"),
        (3, texts[1], None),
        (3, texts[1], None),
    ]
    edge_case_rows += [
        (4, texts[1], "b"),
        (5, texts[2], "b"),
        (6, generate_text(9, 100_000), "c"),
    ]
    docs = spark.createDataFrame(
        edge_case_rows[:rows], "doc_id long, text string, source string"
    )
    tables = {
        "documents": docs.selectExpr(
            "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(
            [(1, None, None), (None, 1, 0)][:rows],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": spark.createDataFrame(
            [(None, texts[2]), (1, None)][:rows], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df.coalesce(1)).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    output_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in output_rows} == (
        {None, 1, 2, 3, 6} if rows else set()
    )
    assert all(
        row.key == "extra"
        and row.n_chars == (None if row.text is None else len(row.text))
        for row in output_rows
    )
