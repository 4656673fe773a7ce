from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from keelson.llm import divergence
from keelson.llm.divergence import count_terms, source_divergences

SMALL = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def terms(text: str) -> list[str]:
    return [t.translate(SMALL) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]


def by_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """Every share and every pair of sources, term by term."""
    documents, groups = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = terms(text or "")
        documents[lang or ""].update(set(found))
        groups[lang or "", source or ""].update(found)
    result = []
    for lang in documents.keys() | {lang for lang, _ in groups}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        total = sum((c for (other, _), c in groups.items() if other == lang), Counter())

        def share(counts, term):
            return 1 + 10**9 * (counts[term] + 1) // (sum(counts[t] for t in kept) + len(kept))

        def ranked(part, found):
            for rank, (value, item) in enumerate(sorted(found, key=lambda r: (-r[0], r[1].encode())), 1):
                yield lang, source, part, item, value, rank

        for source in [s for other, s in groups if other == lang]:
            own = groups[lang, source]
            pairs = []
            for item in [s for other, s in groups if other == lang and s != source]:
                shares = [(share(own, t), share(groups[lang, item], t)) for t in kept]
                pairs.append((sum((p - q) ** 2 // q for p, q in shares), item))
            shares = [(t, share(own, t), share(total, t)) for t in kept if own[t]]
            apart = [((p - q) ** 2 // q, t) for t, p, q in shares if p > q]
            result += [*ranked("pair", pairs), *list(ranked("term", apart))[:top]]
    return sorted(result)


def corpus() -> list[tuple]:
    draw = np.random.default_rng(8)
    words = ["Alpha", "beta", "GAMMA", "été", "Été", "naïve", "don't", "x1y", "漢字", "a", "zeta-eta", "theta", "iota"]
    rows = []
    for lang in ("en", "fr", None):
        for source in ("s0", "s0", "s0", "s1", "s2", None, "é"):
            for _ in range(4):
                few = draw.choice(len(words), size=draw.integers(2, len(words)), replace=False)
                rows.append((lang, source, " ".join(words[i] for i in draw.choice(few, size=30))))
    return rows + [("en", "empty", None), ("en", "signs", "12 ... 3"), ("xx", "only", "one two"), ("xx", "also", ""), ("yy", "s", "")]


def test_equals_a_count_of_every_term_and_pair(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4)
    found = sorted(map(tuple, source_divergences(docs, top_terms=5).collect()))
    assert found == by_force(rows, 3, 5)
    assert ("xx", "also", "pair", "only", 0, 1) in found


def test_small_tables_and_slices_change_nothing(monkeypatch):
    text = " ".join(t or "" for _, _, t in corpus())
    whole = count_terms(text.encode())
    assert whole == Counter(t.encode() for t in terms(text))
    monkeypatch.setattr(divergence, "SLICE", 7)
    assert count_terms(text.encode()) == whole


def test_a_full_table_is_written_out_and_adds_up(monkeypatch):
    batch = pa.RecordBatch.from_pylist([{"lang": "en", "source": s or "", "text": (t or "").encode()} for _, s, t in corpus()])

    def summed() -> Counter:
        total = Counter()
        for row in (r for part in divergence.fold(iter([batch])) for r in part.to_pylist()):
            total[row["term"], row["source"]] += row["n"]
            total[row["term"]] += row["documents"]
        return total

    whole = summed()
    monkeypatch.setattr(divergence, "TABLE_TERMS", 3)
    assert summed() == whole and whole["alpha"] > 3


def test_odd_rows(odd_docs, no_docs):
    found = source_divergences(odd_docs.union(odd_docs.withColumns({"source": divergence.F.lit("other")})), 1)
    rows = [tuple(r) for r in odd_docs.select("lang", "source", "text").collect()]
    assert sorted(map(tuple, found.collect())) == by_force(rows + [(r[0], "other", r[2]) for r in rows], 1, 200)
    assert source_divergences(no_docs).count() == 0
