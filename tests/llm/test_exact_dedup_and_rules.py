import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from layerflow.llm.exact_dedup import deduplicate, new_index, without_copies
from layerflow.llm.quality_rules import BLEND, accepted, bucket_counts, fit, measure, middle

TEXTS = ["Ab c", "aB C", None, "", "É", "é", "ab c ", "x " * 99, "line one\n\n \nline one\nline  one\n" * 3, "a b c d a b c # $%\x0b<b> c" * 9]
SCHEMA = "doc_id long, text string, kept string"


def folded(text):
    return hashlib.sha256(re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()).hexdigest()


def test_the_largest_id_of_each_text_stays(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 3)]
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[folded(text)].append(i)
    index = new_index(4)
    found = deduplicate(spark.createDataFrame(rows, SCHEMA), index).collect()
    assert len(found) == len(rows)
    for r in found:
        own = groups[folded(rows[r["doc_id"]][1])]
        assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (max(own), len(own), r["doc_id"] == max(own), folded(rows[r["doc_id"]][1]))
    later = spark.createDataFrame([(100, "AB C", "x"), (101, "new", "x"), (102, "new", "x"), (None, "newer", "x")], SCHEMA)
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in deduplicate(later, index).collect()} == {(100, 21, False), (101, 102, False), (102, 102, True), (None, None, True)}
    assert index.rows(spark).count() == len(groups) + 2


def test_copies_leave_all_columns(spark):
    docs = spark.createDataFrame([(1, "a", "p"), (2, "A", "q"), (None, "a", "r"), (3, None, "s")], SCHEMA)
    assert without_copies(docs, new_index(2)).columns == docs.columns
    assert sorted(r["kept"] for r in without_copies(docs, new_index(2)).collect()) == ["q", "r", "s"]
    assert without_copies(docs.limit(0), new_index(2)).count() == 0


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rules_count_as_a_plain_reading_does(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)
    model = fit(docs, docs.select("doc_id"))
    found = sorted(measure(docs, model).collect())
    assert len(found) == len(TEXTS)
    for r, text in zip(found, TEXTS, strict=True):
        want = plain_counts(text)
        assert tuple(r)[1:6] == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["kept"] and r["base_failed"])


def test_unlike_text_is_rejected_and_good_text_stays(spark):
    good = [(i, " ".join(f"word{(i * 7 + k * k) % 90}" for k in range(80)), "x") for i in range(120)]
    bad = [(1000 + i, " ".join(f"zq{(i * 31 + k * 17) % 5000}$$" for k in range(80)), "x") for i in range(20)]
    docs = spark.createDataFrame([*good, *bad], SCHEMA)
    kept = accepted(docs, fit(docs, docs.where("doc_id < 60").select("doc_id")))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == list(range(120))
    assert accepted(docs.limit(0), fit(docs.limit(0), docs.select("doc_id"))).count() == 0


def test_every_trusted_text_counts(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: F.concat(F.lit("w"), (F.col("id") * k % 5003).cast("string")))
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    trusted = docs.where("doc_id >= 1000")
    target, corpus = bucket_counts(trusted.where("xxhash64(doc_id) % 2 = 0")), bucket_counts(docs)
    want = np.log(1 - BLEND + BLEND * (target / target.sum()) / np.maximum(corpus / corpus.sum(), 1e-300))
    assert np.allclose(fit(docs, trusted.select("doc_id")).ratios, want)


def test_the_middle_of_counted_values_is_their_median():
    values, counts = np.array([3.0, 1.0, 2.0, 9.0]), np.array([1, 2, 1, 2])
    assert middle(values, counts) == np.median(np.repeat(values, counts)) == 2.5
