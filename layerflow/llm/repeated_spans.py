"""Remove byte strings that occur more than once in a corpus.

Each window of ``size`` bytes has an anchor: its smallest gram (by hash) of
``GRAM`` bytes; equal windows have equal anchors at equal places. Anchors that
occur once drop out, which leaves few windows for the second pass. That pass
matches the windows around each anchor by a 64-bit hash of all their bytes:
equal hashes count as repeated windows. All repeated windows of one anchor contain it, so
together they are one span, and each text loses the union of its spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.common import bit_filter, identified_texts, in_groups, saved
from layerflow.llm.words import BASE, BYTE_VALUES, INVERSE, mixed, powers

FILTER_BITS = 1 << 25
#: Anchors with more occurrences are sorted as single windows, spread over all tasks.
CROWD = 20_000


def gram_size(size: int) -> int:
    return max(1, size // 3)


def text_class(data: bytes) -> int:
    """A number for the text as a whole; equal texts share it."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(data)).astype(np.int64))


def anchors(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which text, where in it, and the hash of the gram, for the smallest gram of every window of ``size`` bytes."""
    none = np.zeros(0, np.int64)
    long = [i for i, t in enumerate(texts) if len(t) >= size]
    if not long:
        return none, none, none
    gram = gram_size(size)
    width = size - gram + 1
    data = np.frombuffer(b"".join([texts[i] for i in long]), np.uint8)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[gram:] - sums[:-gram]) * powers(INVERSE, len(data))[: len(data) - gram + 1])
    bits = np.uint64(len(hashes).bit_length())
    keys = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: len(keys) - width + 1], ahead[width - 1 : len(keys)])
    starts = np.cumsum([0, *(len(texts[i]) for i in long)])
    inside = np.ones(len(least), bool)
    for end in starts[1:-1]:
        inside[end - size + 1 : end] = False
    chosen = np.zeros(len(keys), bool)
    chosen[(least[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = True
    found = np.flatnonzero(chosen)
    text = np.searchsorted(starts, found, side="right") - 1
    return np.array(long)[text], found - starts[text], hashes[found].view(np.int64)


def repeated_anchors(docs: DataFrame, size: int) -> np.ndarray:
    """A filter with the anchors that occur at two places of different texts or of one."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for _, texts in in_groups(batch.column(0).to_pylist()):
                text, place, anchor = anchors(texts, size)
                classes = np.array([text_class(t) for t in texts], np.int64)
                where = mixed(classes[text].view(np.uint64) + place.astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_pydict({"anchor": anchor, "where": where})

    found = docs.select("text").mapInArrow(batches, "anchor long, where long")
    twice = found.groupBy("anchor").agg(F.min("where").alias("least"), F.max("where").alias("most")).where("least <> most")
    return bit_filter(twice.select(F.col("anchor").alias("value")), FILTER_BITS)


def surroundings(docs: DataFrame, size: int, repeated: np.ndarray) -> DataFrame:
    """anchor, class, place and the bytes that windows with the anchor can cover; ``before`` of them precede it.

    Where a text itself repeats all these bytes, as periodic texts do at every
    turn, they come once. What they cover is a row without an anchor then,
    from ``place`` to ``until``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated)
    gram = gram_size(size)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in source:
            for _, texts in in_groups(batch.column(0).to_pylist()):
                classes = [text_class(t) for t in texts]
                fresh = [c not in seen and (len(seen) >= 1 << 20 or not seen.add(c)) for c in classes]
                text, place, anchor = anchors([t if new else b"" for t, new in zip(texts, fresh, strict=True)], size)
                kept = shared.value[anchor % FILTER_BITS]
                text, place, anchor = text[kept], place[kept], anchor[kept]
                first = np.maximum(place - (size - gram), 0)
                yield once_in_a_text(texts, np.array(classes, np.int64), text, place, first, anchor, size)

    return docs.select("text").mapInArrow(batches, "anchor long, class long, place long, before long, until long, around binary")


def once_in_a_text(texts: list[bytes], classes: np.ndarray, text: np.ndarray, place: np.ndarray, first: np.ndarray, anchor: np.ndarray, size: int) -> pa.RecordBatch:
    seen: dict[tuple[int, int, bytes], int] = {}
    again: dict[int, list[tuple[int, int]]] = {}
    for i, (t, a, p) in enumerate(zip(text.tolist(), first.tolist(), place.tolist(), strict=True)):
        around = texts[t][a : p + size]
        earlier = seen.setdefault((t, p - a, around), i)
        if earlier != i:
            again.setdefault(t, []).extend([(int(first[earlier]), int(first[earlier]) + len(around)), (a, a + len(around))])
    kept = np.fromiter(seen.values(), np.int64, len(seen))
    spans = [(t, *span) for t, own in again.items() for span in merged(own)]
    numbers = np.array(spans, np.int64).reshape(-1, 3).T
    none = pa.nulls(len(spans), pa.int64())
    join = lambda a, b: pa.concat_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())])
    return pa.RecordBatch.from_pydict(
        {
            "anchor": join(anchor[kept], none),
            "class": join(classes[text[kept]], classes[numbers[0]]),
            "place": join(place[kept], numbers[1]),
            "before": join(place[kept] - first[kept], none),
            "until": join(pa.nulls(len(kept), pa.int64()), numbers[2]),
            "around": pa.array([x for *_, x in seen] + [None] * len(spans), pa.binary()),
        }
    )


def window_hashes(before: np.ndarray, around: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window by its start before the anchor (column 0: farthest), and which windows the text has."""
    reach = size - gram_size(size)
    data = np.zeros((len(around), reach + size), np.uint8)
    for i, (b, x) in enumerate(zip(before, around, strict=True)):
        data[i, reach - b : reach - b + len(x)] = np.frombuffer(x, np.uint8)
    sums = np.zeros((len(around), reach + size + 1), np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, reach + size), axis=1, out=sums[:, 1:])
    columns = np.arange(reach + 1)
    hashes = mixed((sums[:, size:] - sums[:, : reach + 1]) * powers(INVERSE, reach + 1) + columns.astype(np.uint64))
    sizes = np.array([len(x) for x in around])
    there = (columns >= (reach - before)[:, None]) & (columns + size <= (reach - before + sizes)[:, None])
    return hashes, there


def spans_of(rows: pa.Table, size: int) -> dict[str, np.ndarray]:
    """The span of repeated windows of each row, given all rows of some anchors."""
    before, place = rows["before"].to_numpy(), rows["place"].to_numpy()
    hashes, there = window_hashes(before, rows["around"].to_pylist(), size)
    at = np.flatnonzero(there)
    keys = hashes.ravel()[at]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(hashes.size, bool)
    twice[at[order[1:][same]]] = True
    twice[at[order[:-1][same]]] = True
    return spans_from(twice.reshape(hashes.shape), rows["class"].to_numpy(), place, size)


def spans_from(twice: np.ndarray, classes: np.ndarray, place: np.ndarray, size: int) -> dict[str, np.ndarray]:
    some = twice.any(axis=1)
    twice, start = twice[some], place[some] - (size - gram_size(size))
    last = twice.shape[1] - 1 - twice[:, ::-1].argmax(axis=1)
    return {"class": classes[some], "start": start + twice.argmax(axis=1), "end": start + last + size}


def repeated_in_groups(around: DataFrame, size: int, rows_at_once: int = 4000) -> DataFrame:
    """class, start and end of the spans at anchors that lie in one task each."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in source:
            for at in range(0, batch.num_rows, rows_at_once):
                part = pa.Table.from_batches([batch.slice(at, rows_at_once)])
                waiting = pa.concat_tables([waiting, part]) if waiting else part
                if len(waiting) >= rows_at_once:
                    anchor = waiting["anchor"].to_numpy()
                    whole = int(np.searchsorted(anchor, anchor[-1]))
                    if whole:
                        yield pa.RecordBatch.from_pydict(spans_of(waiting.slice(0, whole), size))
                        waiting = waiting.slice(whole)
        if waiting:
            yield pa.RecordBatch.from_pydict(spans_of(waiting, size))

    dealt = around.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(batches, "class long, start long, end long")


def repeated_in_crowds(around: DataFrame, size: int) -> DataFrame:
    """The same for anchors with too many occurrences for one task: windows are counted one by one."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = size - gram_size(size)
        for batch in source:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                hashes, there = window_hashes(rows.column("before").to_numpy(), rows.column("around").to_pylist(), size)
                row, column = np.nonzero(there)
                yield pa.RecordBatch.from_pydict({"window": hashes[row, column].view(np.int64), "class": rows.column("class").to_numpy()[row], "start": rows.column("place").to_numpy()[row] - reach + column})

    windows = saved(around.mapInArrow(batches, "window long, class long, start long"), "windows")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return windows.join(twice, "window").select("class", "start", (F.col("start") + size).alias("end"))


def repeated_spans(docs: DataFrame, size: int) -> DataFrame:
    """class and spans (start, end) of the texts that hold repeated strings of ``size`` bytes, besides whole equal texts."""
    columns = ["anchor", "class", "place"]
    rows = saved(surroundings(docs, size, repeated_anchors(docs, size)), "surroundings")
    within = rows.where("until is not null").select("class", F.col("place").alias("start"), F.col("until").alias("end"))
    around = rows.where("until is null").drop("until")
    counts = around.groupBy("anchor").agg(F.count("*").alias("n"))
    crowds = saved(counts.where(F.col("n") > CROWD).select("anchor"), "crowds")
    usual = around
    found = None
    if crowds.limit(1).count():
        usual = around.join(crowds, "anchor", "left_anti")
        found = repeated_in_crowds(around.join(crowds, "anchor").dropDuplicates(columns), size)
    spans = repeated_in_groups(usual.dropDuplicates(columns), size)
    spans = spans.union(within).union(found) if found else spans.union(within)
    return spans.groupBy("class").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, size: int = 400, with_text: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``size`` bytes that also starts anywhere else.

    Texts are judged as UTF-8 on the input; strings never cross texts. A null
    text is an empty one. Rows that repeat are texts of their own, so texts of
    ``size`` bytes that occur twice vanish. Returns one row per row of
    ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256, and with
    ``with_text`` also kept (broken characters are replaced).
    """
    docs = identified_texts(docs, id_col, text_col)
    spans = saved(repeated_spans(docs, size), "repeated-spans")
    rows = saved(digested(docs, bit_filter(spans.select(F.col("class").alias("value")), FILTER_BITS), with_text), "digested-texts")
    known = saved(rows.groupBy("class").agg(F.count("*").alias("copies")).join(spans, "class", "left"), "classes")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            out: dict[str, list] = {"n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
            for n, digest, text, copies, own in zip(*(batch.column(c).to_pylist() for c in ("n_bytes", "text_sha256", "text", "copies", "spans")), strict=True):
                removed = [(0, n)] if copies > 1 and n >= size else merged([(s["start"], s["end"]) for s in own or ()])
                if removed:
                    text = without(text or b"", removed)
                    digest = hashlib.sha256(text).hexdigest()
                out["n_removed"].append(sum(b - a for a, b in removed))
                out["n_spans"].append(len(removed))
                out["kept_sha256"].append(digest)
                out["kept"].append((text or b"").decode("utf-8", "replace") if with_text else None)
            if not with_text:
                del out["kept"]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), **out})

    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * with_text
    return rows.join(known, "class").select("doc_id", "n_bytes", "text_sha256", "text", "copies", "spans").mapInArrow(batches, schema)


def digested(docs: DataFrame, touched: np.ndarray, with_text: bool) -> DataFrame:
    """Size, class and digest of every text, and the text itself if it may have something to remove."""
    shared = docs.sparkSession.sparkContext.broadcast(touched)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column(1).to_pylist()]
            classes = [text_class(t) for t in texts]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "class": pa.array(classes, pa.int64()),
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "text_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                    "text": pa.array([t if with_text or shared.value[c % FILTER_BITS] else None for t, c in zip(texts, classes, strict=True)], pa.binary()),
                }
            )

    return docs.mapInArrow(batches, f"doc_id {kind}, class long, n_bytes long, text_sha256 string, text binary")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal runs that ``spans`` cover."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in removed for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
