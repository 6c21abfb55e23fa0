"""Source audit: equal to a plain computation with whole fractions, on tables and on odd rows."""

import os
import re
from collections import Counter, defaultdict

import pytest

from ratewise.llm.divergence import audit_sources, source_divergence
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "term string, text string, lang string, source string, rank int, value long"


def expected(rows, min_documents=30, top=50):
    """The audit of (text, lang, source) rows, term by term and pair by pair."""
    groups, found = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(words)
        found[lang or ""].update(set(words))
    result = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in found[lang].items() if n >= min_documents]
        sources = sorted(source for key, source in groups if key == lang)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual = shares(sum((groups[lang, s] for s in sources), Counter()))
        by_source = {s: shares(groups[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(by_source[s][t] - by_source[o][t]) for t in kept), o.encode(), o)
                     for o in sources if o != s]
            terms = [(usual[t] - by_source[s][t], t.encode(), t) for t in kept
                     if groups[lang, s][t] and by_source[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item, -value, k) for k, (value, _, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_tables(spark, folder):
    docs = spark.read.parquet(os.path.join(data_dir(folder), "documents.parquet")).select("text", "lang", "source")
    found = [tuple(r) for r in source_divergence(spark, data_dir(folder)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected([tuple(r) for r in docs.collect()])


def test_odd_rows(spark):
    rows = [("Straße ÉTÉ été A1b_c", "de", "x"), ("a a\x00b", "de", "x"), ("a", "de", None), (None, None, None),
            ("", "de", "empty"), ("b " * 5 + "Zz", "en", "x"), ("zz b", "en", "y"), ("日本 日本　a", "de", "y")]
    rows += [("long text " * 200_000, "de", "y")] + rows[:3]
    docs = spark.createDataFrame([(None, *r, 7, None) for r in rows], SCHEMA)
    for least in (1, 2, 100):
        found = [tuple(r) for r in audit_sources(docs, least, 3).collect()]
        assert len(found) == len(set(found)) and set(found) == expected(rows, least, 3)
    assert audit_sources(docs.limit(0)).count() == 0
