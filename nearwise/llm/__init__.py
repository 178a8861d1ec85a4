"""Operators that prepare text for training language models. The rest of the library does not depend on them."""

from nearwise.llm.decontamination import decontaminate, find_contamination
from nearwise.llm.exact_search import exact_top_k
from nearwise.llm.html_extraction import extract_main_text, induce_wrappers
from nearwise.llm.lsh_forest import LshForest
from nearwise.llm.mixing import mix_sources, plan_mix
from nearwise.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from nearwise.llm.quality import (
    QualityModel,
    filter_quality,
    score_quality,
    train_quality,
)
from nearwise.llm.repeated_spans import remove_repeats
from nearwise.llm.secret_scan import redact_secrets, scan_secrets
from nearwise.llm.token_counts import count_tokens, list_token_files
from nearwise.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

__all__ = [
    "LshForest",
    "QualityModel",
    "ToxicityModel",
    "count_tokens",
    "decontaminate",
    "drop_near_duplicates",
    "exact_top_k",
    "extract_main_text",
    "filter_quality",
    "find_contamination",
    "find_near_duplicates",
    "induce_wrappers",
    "list_token_files",
    "mix_sources",
    "plan_mix",
    "redact_secrets",
    "remove_repeats",
    "scan_secrets",
    "score_quality",
    "score_toxicity",
    "train_quality",
    "train_toxicity",
]
