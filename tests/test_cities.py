"""City names against a plain count over the customer rows."""

import re
import unicodedata
from collections import Counter

import pytest

from starmart import jobs
from starmart.schemas import MISSING_TOKENS
from tests.conftest import data_dir


def bare(text):
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_city_names_equal_a_plain_count(spark, sample):
    first = {}
    for r in spark.read.parquet(data_dir(sample) + "/shop_customers.parquet").coalesce(1).toLocalIterator():
        first.setdefault(r.customer_id, (r.customer_state, r.customer_city))
    pairs = Counter(p for p in first.values() if p[1] and p[1].strip() and p[1] not in MISSING_TOKENS)

    def place(pair):
        state = None if pair[0] is None or pair[0] in MISSING_TOKENS else pair[0].strip().upper() or None
        return state, unicodedata.normalize("NFC", re.sub(r"\s+", " ", pair[1]).strip().lower())

    votes = {}
    for pair, n in pairs.items():
        state, clean = place(pair)
        votes.setdefault((state, bare(clean)), Counter())[clean] += n
    expected = set()
    for pair, n in pairs.items():
        state, clean = place(pair)
        counts = votes[state, bare(clean)]
        expected.add((*pair, state, min(counts, key=lambda c: (-counts[c], c)), n))
    found = list(map(tuple, jobs.city_name_master(spark, data_dir(sample)).collect()))
    assert len(found) == len(expected) and set(found) == expected
