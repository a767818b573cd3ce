"""Compare text and timestamp functions with Python reference implementations on random synthetic inputs."""

import random
import re
import time
from datetime import UTC, datetime
from functools import partial

import pytest

from tests import plain_text
from tests.support import evaluate
from ticketlens.functions.text import (
    SPECIFIC_FIRST_ORDER,
    STANDARD_ORDER,
    clean_text,
    mask_pii,
)
from ticketlens.functions.times import parse_instant

FRAGMENTS = [
    *(
        "0",
        "12",
        "345",
        "345.",
        "6789",
        "6789",
        "+55",
        "\u0663\u0664",
        "\U0001d7d8\U0001d7d9",
    ),
    *(
        "a",
        "Zq",
        "@",
        "x@y",
        ".com",
        "http://",
        "\u00e9",
        "\u0301",
        "\u00b2",
        "\U0001d400",
    ),
    *" .-/()_|%[]\n\u00a0\u2028\u200d\x1c",
]
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?",
    re.ASCII,
)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(11)
    alphabets = [rng.sample(FRAGMENTS, rng.randint(2, 8)) for _ in range(30_000)]
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, 16))) for alphabet in alphabets
    ]


def find_mismatches(spark, spark_fn, reference_fn, values) -> list:
    results = zip(values, evaluate(spark, spark_fn, values))
    return [
        (value, result) for value, result in results if result != reference_fn(value)
    ]


@pytest.mark.parametrize("order", [STANDARD_ORDER, SPECIFIC_FIRST_ORDER])
def test_mask_pii_matches_reference(spark, texts, order):
    mask_fn = partial(mask_pii, order=order)
    assert not find_mismatches(
        spark, mask_fn, lambda text: plain_text.mask(text, order)[0], texts
    )


def test_masks_emails_adjacent_to_other_emails_or_special_characters(spark):
    rng = random.Random(13)
    fragments = [*"a.-+_@|\u00e9 7", "@b.cd"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(2, 12))) for _ in range(30_000)
    ]
    assert sum(plain_text.mask(text)[1]["EMAIL"] > 1 for text in texts) > 100
    assert not find_mismatches(
        spark, mask_pii, lambda text: plain_text.mask(text)[0], texts
    )


def test_email_masking_takes_linear_time_on_long_inputs(spark):
    runs = ["a." * 40_000, "a-" * 40_000]
    non_emails = [
        template.format(run)
        for run in runs
        for template in ("{0} @", "{0}@", "x@{0}", "{0}@{0}")
    ]
    evaluate(spark, mask_pii, ["warm@example.com"])
    start_time = time.monotonic()
    masked = evaluate(spark, mask_pii, [*non_emails, f"..{runs[0]}@example.com"])
    assert time.monotonic() - start_time < 5
    assert masked == [*non_emails, "..[EMAIL]"]


@pytest.mark.parametrize("strip_marks", [False, True])
def test_clean_text_matches_reference(spark, texts, strip_marks):
    clean_fns = [
        partial(fn, strip_marks=strip_marks) for fn in (clean_text, plain_text.clean)
    ]
    assert not find_mismatches(spark, *clean_fns, texts)


def plain_instant(text: str) -> datetime | None:
    if not TIMESTAMP_PATTERN.fullmatch(text.strip(" ")):
        return None
    try:
        parsed = datetime.fromisoformat(text.strip(" "))
    except ValueError:
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def test_parse_instant_matches_reference_on_mutated_timestamps(spark):
    rng, texts = random.Random(12), []
    for _ in range(10_000):
        suffix = rng.choice(["", " 23:59:59", "T00:10:20.123Z", "T14:07:09-03:30"])
        characters = list("2024-02-29" + suffix)
        for index in rng.sample(range(1, len(characters)), 2):
            characters[index] = rng.choice([*"0011223456789 +Z", "", "00"])
        texts.append("".join(characters))
    assert sum(plain_instant(text) is not None for text in texts) > 500
    assert not find_mismatches(spark, parse_instant, plain_instant, texts)
