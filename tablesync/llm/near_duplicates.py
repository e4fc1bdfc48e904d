"""Near-duplicate texts by weighted Jaccard similarity of five-word shingles.

A shingle weighs its count in the text times its inverse document frequency, for which a
family of related texts counts as one document: copies must not make their own text look
common.  Families are found with equal weights first.  Improved
consistent weighted sampling draws shingles so that two texts draw the same one with
probability equal to their similarity.  Texts that agree on all draws of a band become
candidates, and the similarity of candidates is then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablesync.llm.components import components
from tablesync.llm.tables import quoted, replacing, staged
from tablesync.llm.words import find_words, mixed, shingles, slices
from tablesync.operators.lookups import flag_likely

WORDS = 5
SIMILARITY = 0.8
RELATED = 0.6  # two texts that are both 0.8 similar to a third are at least this similar
BANDS, DRAWS = 14, 4  # two texts at 0.8 miss each other with probability 0.0006
COMMON = 0.01  # share of the documents from which on a shingle weighs less
COUNTED_TOGETHER = 1000  # texts; half of ``COMMON`` of them must be well above one
MOST_TOGETHER = 8_000_000  # shingles, in case of long texts
FREQUENCY_SLICE = 500_000
SAMPLED_SLICE = 200_000  # bytes; all draws work on the same shingles, which then stay in the processor's cache
PAIRED = 16  # texts of a group, or outside its largest class, up to which they are compared in pairs
PAIR_SLICE = 500_000
_TABLE = 1 << 16
_LOW = np.uint64((1 << 48) - 1)


class Weights:
    """Inverse document frequencies: ln(1 + documents / documents with the shingle).

    ``found`` has the share of documents for every shingle in more than ``least`` of them; all
    others count as being in ``least``.
    """

    def __init__(self, found: list[tuple[int, float]], least: float = COMMON):
        pairs = sorted((key % 2**64, share) for key, share in found)
        self.keys = np.array([key for key, _ in pairs] or [0], np.uint64)
        self.idf = np.log1p(1 / np.array([share for _, share in pairs] or [least]))
        self.top = float(np.log1p(1 / least))

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.idf[at], self.top)


def _maybe_common(docs: DataFrame, text: str, least: float, total: int) -> np.ndarray:
    """Every shingle in more than ``least`` of all ``total`` documents, and some others, sorted.

    Texts are counted in lots.  Of each count only what exceeds half of ``least`` of the lot's
    texts is kept.  Over all lots that is more than half of ``least`` of the documents for a
    shingle in more than ``least`` of them, so none is missed, and rare ones aren't shuffled.
    At most 2 / ``least`` keys for each shingle of an average document reach the driver.
    """

    def counted(lot: list[np.ndarray], texts: int) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *lot]), return_counts=True)
        above = counts - least / 2 * texts
        kept = above > 0
        return pa.RecordBatch.from_arrays([pa.array(keys[kept].astype(np.int64)), pa.array(above[kept])], names=["key", "above"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot, texts, size = [], 0, 0
        for batch in batches:
            for part in slices(batch.column(0), FREQUENCY_SLICE):
                lot.append(shingles(find_words(part), WORDS)[0])
                texts, size = texts + len(part.bounds) - 1, size + len(lot[-1])
                if texts >= COUNTED_TOGETHER or size >= MOST_TOGETHER:
                    yield counted(lot, texts)
                    lot, texts, size = [], 0, 0
        yield counted(lot, texts)

    found = docs.select(quoted(text)).mapInArrow(count, "key long, above double").groupBy("key").agg(F.sum("above").alias("above"))
    return np.sort(found.where(F.col("above") > least / 2 * total).select("key").toArrow().column(0).to_numpy().astype(np.uint64))


def _document_counts(docs: DataFrame, text: str, among: np.ndarray) -> DataFrame:
    """In how many documents each of the sorted keys ``among`` occurs: (key, docs)."""
    held = docs.sparkSession.sparkContext.broadcast(among)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), FREQUENCY_SLICE):
                words = find_words(part)
                keys, first = shingles(words, WORDS)
                owner = words.text[first].astype(np.uint64)
                known = held.value[np.minimum(np.searchsorted(held.value, keys), len(held.value) - 1)] == keys
                keys, owner = keys[known], owner[known]
                _, once = np.unique(keys ^ mixed(owner + np.uint64(1)), return_index=True)
                keys, counts = np.unique(keys[once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))], names=["key", "docs"])

    return docs.select(quoted(text)).mapInArrow(count, "key long, docs long").groupBy("key").agg(F.sum("docs").alias("docs"))


def common_shingles(docs: DataFrame, text: str) -> Weights:
    """Weights from exact counts over all documents, however they are partitioned."""
    total = docs.count()
    least = max(COMMON, 1 / max(total, 1))
    keys = _maybe_common(docs, text, least, total)
    if not len(keys):
        return Weights([], least)
    counted = _document_counts(docs, text, keys)
    return Weights([(row["key"], row["docs"] / total) for row in counted.where(F.col("docs") > least * total).collect()], least)


def _draw_table() -> dict[str, np.ndarray]:
    random = np.random.default_rng(5)
    return {"r": random.gamma(2, 1, _TABLE), "log_c": np.log(random.gamma(2, 1, _TABLE)), "beta": random.random(_TABLE)}


class Sampler:
    """Consistent weighted samples of the shingles of many texts.

    For shingle k of weight S, with r and c from Gamma(2, 1) and b uniform, all fixed by k's
    hash: t = floor(ln S / r + b), ln a = ln c - r (t - b) - r; the smallest a is drawn, and
    the sample is (k, t).  The random numbers come from a table.  Most shingles have the same
    weight, for which the order of a is worked out once.
    """

    def __init__(self, weights: Weights):
        self.weights, self.table = weights, _draw_table()
        log_a, self.t = self._log_a(np.arange(_TABLE), np.log(weights.top))
        self.sorted = np.sort(log_a)
        self.order = np.argsort(np.argsort(log_a)).astype(np.uint64) << np.uint64(48)

    def _log_a(self, entry: np.ndarray, log_weight) -> tuple[np.ndarray, np.ndarray]:
        r, log_c, beta = (self.table[k][entry] for k in ("r", "log_c", "beta"))
        t = np.floor(log_weight / r + beta)
        return log_c - r * (t - beta) - r, t

    def bands(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """For each text its weight and a list of ``BANDS`` keys; empty below five words."""
        sizes, values, totals = [np.zeros(1, np.int64)], [], [np.zeros(0)]
        for part in slices(texts, SAMPLED_SLICE):
            words = find_words(part)
            keys, first = shingles(words, WORDS)
            n = len(part.bounds) - 1
            per_text = np.bincount(words.text[first], minlength=n)
            sizes.append(np.where(per_text > 0, BANDS, 0))
            idf = self.weights.of(keys)
            totals.append(np.bincount(words.text[first], idf, minlength=n))
            if not len(keys):
                continue
            weight = idf * _counts(keys, words.text[first])
            other = np.flatnonzero(weight != self.weights.top)
            log_weight = np.log(weight[other])
            starts = (np.cumsum(per_text) - per_text)[per_text > 0]
            out = np.zeros((len(starts), BANDS), np.uint64)
            for k in range(BANDS * DRAWS):
                h = mixed(keys * np.uint64(2 * k + 3) + np.uint64(k))
                entry = (h >> np.uint64(48)).view(np.int64)
                drawn = self.order[entry]
                drawn |= h & _LOW
                if len(other):
                    log_a, t = self._log_a(entry[other], log_weight)
                    place = np.minimum(np.searchsorted(self.sorted, log_a), _TABLE - 1).astype(np.uint64)
                    shift = (t - self.t[entry[other]]).astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                    drawn[other] = (place << np.uint64(48)) | ((h[other] + shift) & _LOW)
                least = np.minimum.reduceat(drawn, starts) & _LOW
                out[:, k // DRAWS] = mixed(out[:, k // DRAWS] * np.uint64(0xD6E8FEB86659FD93) + least + np.uint64(k))
            values.append(out.ravel())
        flat = np.concatenate([np.zeros(0, np.uint64), *values]).astype(np.int64)
        return pa.array(np.concatenate(totals)), pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), flat)


def _counts(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each shingle occurs in its text."""
    pairs = keys ^ mixed(text.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(pairs)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.ones(len(keys))
    distinct, counts = np.unique(ordered, return_counts=True)
    return counts[np.searchsorted(distinct, pairs)].astype(float)


class Shared(NamedTuple):
    """Different shingles of pairs of texts; ``counts`` has their numbers in the left and the right text."""

    first: int
    size: int
    pair: np.ndarray
    key: np.ndarray
    idf: np.ndarray
    counts: np.ndarray


def _side_by_side(left: pa.Array, right: pa.Array, weights: Weights) -> Iterator[Shared]:
    """Compare texts a few pairs at a time, so that memory is bounded by the longest pair."""
    ends = np.cumsum(pc.add(pc.binary_length(left), pc.binary_length(right)).to_numpy(zero_copy_only=False).astype(np.int64))
    done = 0
    while done < len(left):
        end = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + PAIR_SLICE, "right")))
        n = end - done
        both = pa.concat_arrays([side.slice(done, n).cast(pa.large_string()) for side in (left, right)])
        (part,) = slices(both.take(pa.array(np.arange(2 * n).reshape(2, -1).T.ravel())), 1 << 62)
        words = find_words(part)
        keys, first = shingles(words, WORDS)
        pair, side = words.text[first] // 2, words.text[first] % 2
        _, at, back = np.unique(keys ^ mixed(pair.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True)
        counts = np.bincount(back * 2 + side, minlength=2 * len(at)).reshape(-1, 2)
        yield Shared(done, n, pair[at], keys[at], weights.of(keys[at]), counts)
        done = end


def similarities(left: pa.Array, right: pa.Array, weights: Weights) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts; 0 if neither has a shingle."""
    out = [np.zeros(0)]
    for part in _side_by_side(left, right, weights):
        shared = np.bincount(part.pair, part.idf * part.counts.min(axis=1), minlength=part.size)
        total = np.bincount(part.pair, part.idf * part.counts.max(axis=1), minlength=part.size)
        out.append(shared / np.maximum(total, 1e-9))
    return np.concatenate(out)


def _parted(rows: DataFrame, by: str, named: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``by`` is in the only column of ``named``, with some others by chance, and the rest.

    Neither is shuffled, so a join that follows moves few of the texts.
    """
    marked = flag_likely(rows, F.col(by), named, "_named")
    return marked.where("_named").drop("_named"), marked.where("not _named").drop("_named")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    texts, _ = _parted(texts, "digest", pairs.select("a").union(pairs.select("b")))
    left = texts.select(F.col("digest").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("digest").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b")


def _similar(pairs: DataFrame, texts: DataFrame, weights: Weights, least: float = SIMILARITY) -> DataFrame:
    """Links (a, b) between the classes ``root_a`` and ``root_b`` of pairs of texts that are similar."""

    @F.arrow_udf(DoubleType())
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(similarities(a, b, weights))

    compared = _with_texts(pairs, texts).select("root_a", "root_b", similarity("text_a", "text_b").alias("similarity"))
    found = compared.where(F.col("similarity") >= least - 1e-9)
    return staged(found.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")), "similar-pairs")


def _sharing_more(members: DataFrame, texts: DataFrame, weights: Weights) -> DataFrame:
    """Regroup texts by what they share beyond their leader: (part, digest, size, root).

    The leader is the lightest text of its group.  If all that two texts share is also in the
    leader, each is at least as similar to the leader as to the other.  So two similar texts
    that the leader doesn't link share shingles that it lacks, of a weight of at least
    ``need`` = 4/9 (leader + text) - (what the text shares with the leader).  Each text lists
    the shingles the leader lacks from rare to common, and joins a part for every one but
    those at the end that weigh less than ``need`` together.
    """

    def beyond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _side_by_side(batch["text_a"], batch["text_b"], weights):
                shared = np.bincount(part.pair, part.idf * part.counts.min(axis=1), minlength=part.size)
                total = np.bincount(part.pair, part.idf * part.counts.sum(axis=1), minlength=part.size)
                need = SIMILARITY / (1 + SIMILARITY) * total - shared - 1e-6 * total
                more = np.flatnonzero(part.counts[:, 0] > part.counts[:, 1])
                pair = part.pair[more]
                rows = batch.select(["a", "b", "size", "root"]).take(pa.array(part.first + pair))
                weight = part.idf[more] * (part.counts[more, 0] - part.counts[more, 1])
                found = [pa.array(need[pair]), pa.array(part.key[more].astype(np.int64)), pa.array(weight)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *found], names=["a", "b", "size", "root", "need", "key", "weight"])

    pairs = members.where("digest <> leader").select(F.col("digest").alias("a"), F.col("leader").alias("b"), "size", "root")
    listed = _with_texts(pairs, texts).select("a", "b", "size", "root", "text_a", "text_b")
    listed = staged(listed.mapInArrow(beyond, "a binary, b binary, size double, root binary, need double, key long, weight double"), "shared-beyond")
    held = listed.groupBy("b", "key").agg(F.count("*").alias("n")).where("n > 1")
    onward = Window.partitionBy("b", "a").orderBy(F.desc("n"), "key")  # a window over one text's shingles
    listed = listed.join(held, ["b", "key"]).withColumn("left", F.sum("weight").over(onward)).where("left >= need")
    return listed.select(F.xxhash64("b", "key").alias("part"), F.col("a").alias("digest"), "size", "root")


def _led(parts: DataFrame) -> DataFrame:
    """Every text of (part, digest, size, root) with the lightest text of each of its parts:
    (digest, size, root, leader, leader_root)."""
    first = parts.groupBy("part").agg(F.min(F.struct("size", "digest", "root")).alias("first"), F.count("*").alias("n"))
    led = parts.join(first.where("n > 1"), "part")
    return staged(led.select("digest", "size", "root", F.col("first.digest").alias("leader"), F.col("first.root").alias("leader_root")).distinct(), "led-texts")


def _with_leaders(members: DataFrame) -> DataFrame:
    """Pairs (a, b, root_a, root_b) of texts and their leaders that are in different classes so far."""
    names = {"digest": "a", "leader": "b", "root": "root_a", "leader_root": "root_b"}
    return members.where("root <> leader_root").select(*(F.col(c).alias(name) for c, name in names.items()))


def _moved(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Replace each ``root`` by the one that it was joined to."""
    onward = found.select(F.col("node").alias("root"), F.col("root").alias("_onward"))
    return rows.join(onward, "root", "left").withColumn("root", F.coalesce("_onward", "root")).drop("_onward")


def _divided(groups: DataFrame, by: str) -> DataFrame:
    """Texts of groups that are in several classes so far, with the group's number of texts ``n``,
    its largest class ``main`` and the number of texts ``outside`` of that."""
    each = groups.groupBy(by, "root").agg(F.count("*").alias("n"))
    sizes = each.groupBy(by).agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("most"))
    sizes = sizes.select(by, "n", F.col("most.root").alias("main"), (F.col("n") - F.col("most.n")).alias("outside"))
    return groups.join(sizes.where("outside > 0"), by)


def _across(groups: DataFrame, by: str) -> DataFrame:
    """Pairs of each text outside its group's largest class with all texts of other classes.

    A text has at most as many partners as its group has texts outside, or is one of those.
    Texts of which one weighs under 0.8 of the other can't be similar.
    """
    other = groups.select(by, *(F.col(c).alias(f"{c}_b") for c in ("digest", "size", "root")))
    found = groups.where("root <> main").join(other, by).where("root <> root_b")
    found = found.where(F.least("size", "size_b") >= (SIMILARITY - 1e-6) * F.greatest("size", "size_b"))
    ends = (end(c, f"{c}_b") for c in ("digest", "root") for end in (F.greatest, F.least))
    return found.select(*ends).toDF("a", "b", "root_a", "root_b")


def _candidates(texts: DataFrame, weights: Weights) -> DataFrame:
    """Texts that agree with others on a band, each with the lightest of them, as ``_led`` gives them."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(weights)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["digest"], *sampler.bands(batch["text"])], names=["digest", "size", "bands"])

    drawn = staged(texts.select("digest", "text").mapInArrow(bands, "digest binary, size double, bands array<long>"), "bands")
    parts = drawn.select("digest", "size", F.explode("bands").alias("part"))
    shared, _ = _parted(parts, "part", parts.groupBy("part").count().where("count > 1").select("part"))
    return _led(shared.withColumn("root", F.col("digest")))


def _one_of_each_family(texts: DataFrame) -> DataFrame:
    """Texts (digest, text) without those related to another one that stays, by equal weights.

    A text is related to the leader of a band if they are at least ``RELATED`` similar, so
    one comparison each also finds copies that were edited in different places.
    """
    found = components(_similar(_with_leaders(_candidates(texts, Weights([]))), texts, Weights([]), RELATED))
    related = found.where("node <> root").select(F.col("node").alias("digest"))
    likely, others = _parted(texts, "digest", related)
    return others.unionByName(staged(likely.join(related, "digest", "left_anti"), "families"))


def _linked(texts: DataFrame, weights: Weights) -> DataFrame:
    """Classes of different texts (digest, text): (digest, class), named by their smallest digest.

    Texts that agree on a band are compared with the lightest of them, their leader.  Where
    that leaves several classes, a small group is compared in pairs across classes, and a
    large one is divided by what its texts share beyond the leader.  A part with few texts
    outside its largest class is compared across classes; any other gets a leader of its own.
    Every new leader is heavier than the last, so this ends.
    """
    members = _candidates(texts, weights)
    texts_left = staged(_parted(texts, "digest", members.select("digest"))[0], "candidate-texts")
    pairs, classes = _with_leaders(members), texts.select("digest", F.col("digest").alias("root"))
    while True:
        links = _similar(pairs, texts_left, weights)
        if not links.isEmpty():
            found = components(links)
            members, classes = _moved(members, found), _moved(classes, found)
        if members.isEmpty():
            return classes.select("digest", F.col("root").alias("class"))
        placed = staged(_divided(members, "leader"), "divided-groups")
        across = _across(placed.where(F.col("n") <= PAIRED), "leader")
        parts = _sharing_more(placed.where(F.col("n") > PAIRED), texts_left, weights)
        parts = staged(_divided(parts, "part"), "divided-parts")
        across = across.union(_across(parts.where(F.col("outside") <= PAIRED), "part"))
        members = _led(parts.where(F.col("outside") > PAIRED))
        pairs = staged(_with_leaders(members).union(across).distinct(), "pairs")


def find_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of near-duplicates of every row: (key, digest, class, class_id).

    Equal texts are in one class, and so are texts joined by a chain of similarities of at
    least 0.8.  ``class_id`` is the smallest key of the class.  Texts under five words are
    only in a class with equal ones; null counts as empty.  An empty table gives no rows.

    One text of each family of related texts shows which shingles are common.
    """
    body = F.coalesce(F.col(quoted(text)), F.lit(""))
    docs = docs.select(F.col(quoted(key)).alias("key"), body.alias("text"), F.unhex(F.md5(body)).alias("digest"))
    texts = staged(docs.groupBy("digest").agg(F.first("text").alias("text")), "distinct-texts")
    classes = _linked(texts, common_shingles(_one_of_each_family(texts), "text"))
    rows = docs.select("key", "digest").join(classes, "digest")
    return rows.join(rows.groupBy("class").agg(F.min("key").alias("class_id")), "class").select(F.col("key").alias(key), "digest", "class", "class_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each class: one with the smallest key."""
    classes = find_classes(docs, key, text)
    kept = classes.where(F.col(quoted(key)).eqNullSafe(F.col("class_id"))).groupBy("class").agg(F.min("digest").alias("_digest"), F.first("class_id").alias("_key"))
    body = F.unhex(F.md5(F.coalesce(F.col(quoted(text)), F.lit(""))))
    same = (F.col("_digest") == F.col("_own")) & F.col("_key").eqNullSafe(F.col(quoted(key)))
    found = replacing(docs, _own=body).join(kept.select("_digest", "_key"), same, "left_semi")
    return found.dropDuplicates(["_own"]).drop("_own")
