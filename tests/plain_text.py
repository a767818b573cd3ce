"""Row-by-row Python reference implementations for validating the Spark text expressions."""

import math
import re
import unicodedata
from collections import Counter
from itertools import pairwise

from tests.support import latest_by_id, run_reference_sql

# The patterns and stop words are deliberately duplicated so tests catch errors in the library's copy.
PII_PATTERNS = {
    "EMAIL": r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b",
    "PHONE": r"(\+55\s?)?(\(?\d{2}\)?\s?)?\d{4,5}[-.\s]?\d{4}",
    "CPF": r"\d{3}\.?\d{3}\.?\d{3}-?\d{2}",
    "CNPJ": r"\d{2}\.?\d{3}\.?\d{3}/?\d{4}-?\d{2}",
    "CARD": r"\b\d{4}[\s-]?\d{4}[\s-]?\d{4}[\s-]?\d{4}\b",
}
STANDARD_ORDER = ("EMAIL", "PHONE", "CPF", "CNPJ", "CARD")
URL_PATTERN = r"https?://[!$-_a-z]+"
PORTUGUESE_STOP_WORDS = set(
    """de que do da em um para com uma os no se na por mais as dos como mas foi ao ele das tem seu
    sua ou ser quando muito nos eu pelo pela isso ela entre era depois sem mesmo aos ter seus suas
    numa pelos pelas num nem meu minha""".split()
)
# Python's \s also matches four control characters that Unicode does not classify as whitespace.
_ESCAPE_CONTROL_CHARS = {code: 0xE000 + code for code in range(0x1C, 0x20)}
_UNESCAPE_CONTROL_CHARS = {
    escaped: code for code, escaped in _ESCAPE_CONTROL_CHARS.items()
}
SCORE_LABELS = {
    1: "negative",
    2: "negative",
    3: "neutral",
    4: "positive",
    5: "positive",
}


def mask(text, order=STANDARD_ORDER) -> tuple[str, Counter]:
    text = (text or "").translate(_ESCAPE_CONTROL_CHARS)
    match_counts = Counter()
    for pii_type in order:
        text, match_counts[pii_type] = re.subn(
            PII_PATTERNS[pii_type], f"[{pii_type}]", text
        )
    return text.translate(_UNESCAPE_CONTROL_CHARS), match_counts


def clean(text, strip_marks=False) -> str:
    normalized_text = unicodedata.normalize("NFKD", mask(text)[0])
    filtered_chars = [
        c
        for c in normalized_text
        if not (strip_marks and unicodedata.category(c)[0] == "M")
    ]
    url_masked_text = re.sub(URL_PATTERN, "[URL]", "".join(filtered_chars))
    sanitized_chars = [
        c if c.isalnum() or c in "_.,!?;:()[]{}-" else " " for c in url_masked_text
    ]
    return " ".join("".join(sanitized_chars).split())


def words(cleaned_text: str) -> list[str]:
    return [
        w
        for w in re.findall(r"\w\w+", cleaned_text.lower())
        if w not in PORTUGUESE_STOP_WORDS
    ]


def terms(tokens: list[str]) -> Counter:
    return Counter([*tokens, *map(" ".join, pairwise(tokens))])


def load_cleaned_tickets(data_dir) -> dict[int, str]:
    return {
        ticket_id: clean(row["description"])
        for ticket_id, row in latest_by_id(data_dir, "tickets").items()
    }


def load_training_examples(data_dir) -> list[dict]:
    texts = load_cleaned_tickets(data_dir)
    ratings = {
        row["id"]: row["satisfaction_rating"]
        for row in run_reference_sql("merge_ratings", data_dir)
    }
    return [
        {
            "id": ticket_id,
            "cleaned_text": texts[ticket_id],
            "label": SCORE_LABELS[rating],
        }
        for ticket_id, rating in ratings.items()
        if rating and len(texts[ticket_id]) > 10
    ]


def vocabulary(texts: list[str], max_terms: int = 5000) -> list[dict]:
    doc_counts, occurrences = Counter(), Counter()
    for text in texts:
        term_counts = terms(words(text))
        doc_counts.update(term_counts.keys())
        occurrences.update(term_counts)
    eligible_terms = [
        term for term, n in doc_counts.items() if 2 <= n and 100 * n <= 95 * len(texts)
    ]
    return [
        {
            "term": term,
            "doc_count": doc_counts[term],
            "occurrences": occurrences[term],
            "idf": math.log((1 + len(texts)) / (1 + doc_counts[term])) + 1,
        }
        for term in sorted(eligible_terms, key=lambda term: (-occurrences[term], term))[
            :max_terms
        ]
    ]


def compute_tfidf_vector(tokens: list[str], idf: dict[str, float]) -> dict[str, float]:
    weights = {term: n * idf[term] for term, n in terms(tokens).items() if term in idf}
    l2_norm = math.hypot(*weights.values())
    return {term: weight / l2_norm for term, weight in weights.items()}
