"""Link documents whose sets of word n-grams are similar, by a size-aware join.

Two sets are linked when their Jaccard similarity reaches a threshold, which means that
they share at least a certain number of n-grams that depends on their sizes.

* **Small sets** are few n-grams large. Each one lists every subset of just the size that a
  partner must share; equal subsets are links, with nothing left to check.
* **Large sets** enter inverted lists with those of their n-grams that come first in a common
  order. Similar sets meet in a list, and how many lists they share already rules out nearly
  all others. What is left is compared exactly.

The boundary is the largest size for which listing subsets costs no more than reading
inverted lists. Frequent n-grams come last in the common order, so they hardly get lists.

Equal sets count as one. A list is first compared with one of its members only, a few times
over; a group of thousands of near copies becomes one component this way, and afterwards
only members of different components are compared with each other. No pair of different components is left
out, so the components are those of the full join.

Near copies just below the threshold meet in many lists. A sketch of each set, one bit for the parity
of the n-grams that fall on it, tells most of them apart where they meet: two sets differ in at
least as many n-grams as their sketches in bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.staging import sized, small_batches
from mailyard.llm.word_hashes import distinct_sets, hash_words, mix, shingle_hashes
from mailyard.operators.graph import components
from mailyard.session import staged

SIGNED = "doc_id long, n long, set_key long, listed array<long>, subsets array<long>, sides array<int>, sketch array<long>"
#: 64-bit numbers in a sketch, a power of two.
SKETCH = 16
#: Frequent n-grams that are moved to the end of the common order, at most.
FREQUENT = 1 << 17
#: N-grams that a task counts at a time.
BATCH_GRAMS = 2_000_000
#: Times that each inverted list is compared with a single member before the full comparison.
ROUNDS = 3
#: How many subset keys may be made instead of reading one inverted list.
LIST_COST = 16


class Threshold:
    """Jaccard similarity of at least ``part / whole``, in whole numbers."""

    def __init__(self, part: int, whole: int):
        self.part, self.whole = part, whole
        self.boundary = 1
        while self.subsets(self.boundary + 1) <= LIST_COST * self.listed(self.boundary + 1):
            self.boundary += 1

    def shared(self, a: int, b: int) -> int:
        """N-grams that sets of a and b must share."""
        return -(-self.part * (a + b) // (self.part + self.whole))

    def partners(self, a: int) -> range:
        return range(-(-self.part * a // self.whole), self.whole * a // self.part + 1)

    def listed(self, n: int) -> int:
        """How many first n-grams of a set any partner must meet."""
        return n - -(-self.part * n // self.whole) + 1

    def subsets(self, a: int) -> int:
        return sum(comb(a, self.shared(a, b)) for b in self.partners(a))

    def shared_by(self, n: Column, m: Column) -> Column:
        """``shared`` for columns."""
        return F.ceil((n + m) * self.part / (self.part + self.whole))

    def early(self, n: Column, at: Column, m: Column, other_at: Column) -> Column:
        """Whether a common n-gram, at these places of sets of n and m, is one that these must meet in first."""
        shared = self.shared_by(n, m)
        return (at <= n - shared) & (other_at <= m - shared)

    def alike(self, n: Column, m: Column) -> Column:
        """Whether sets of n and m are close enough in size."""
        return (n * self.part <= m * self.whole) & (m * self.part <= n * self.whole)

    def close(self, n: Column, sketch: Column, m: Column, other_sketch: Column) -> Column:
        """Whether the sketches of sets of n and m differ in no more bits than similar sets can in n-grams."""
        differing = sum((F.bit_count(sketch[i].bitwiseXOR(other_sketch[i])) for i in range(SKETCH)), F.lit(0))
        return differing <= n + m - 2 * self.shared_by(n, m)

    def possible(self, n: Column, at: Column, m: Column, other_at: Column, met: Column) -> Column:
        """Whether sets can be similar that meet in ``met`` lists, the last one at these places.

        What else they share comes after these places, and is not listed for one of them.
        """
        unlisted = lambda x: F.ceil(x * self.part / self.whole) - 1
        rest = F.least(n - at - 1, m - other_at - 1, F.greatest(unlisted(n), unlisted(m)))
        return met + rest >= self.shared_by(n, m)


def _subset_keys(members: np.ndarray, limit: Threshold) -> tuple[list[int], list[int]]:
    """A key for each subset that a partner of some size must share, and which partner is larger."""
    a, keys, sides = len(members), [], []
    spread = mix(members)
    total = spread.sum()
    for b in limit.partners(a):
        if b > limit.boundary:
            continue
        tag = np.uint64(min(a, b) * 1009 + max(a, b))
        dropped = [spread[list(c)].sum() for c in combinations(range(a), a - limit.shared(a, b))]
        keys += mix(mix(total - np.array(dropped, np.uint64)) + tag).view(np.int64).tolist()
        sides += [(a > b) - (a < b)] * len(dropped)
    return keys, sides


def set_sketch(members: np.ndarray) -> np.ndarray:
    """For each of 64 * SKETCH bits, whether an odd number of the hashes in a set fall on it."""
    bits = 64 * SKETCH
    place = (members >> np.uint64(65 - bits.bit_length())).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=bits) & 1).astype(bool)).view(np.int64)


def _frequent(documents: DataFrame, size: int) -> np.ndarray:
    """The n-grams found in the most documents, counted over all of them, sorted.

    Each few thousand texts report what they hold at least three times. Errors in these counts
    change only the order in which n-grams are listed, never which documents are linked.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def common() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(grams[n > 2].view(np.int64)), pa.array(n[n > 2])], names=["gram", "n"])

        for batch in small_batches(batches):
            held += distinct_sets(*shingle_hashes(hash_words(batch["text"]), size))
            if sum(map(len, held)) > BATCH_GRAMS:
                yield common()
                held.clear()
        if held:
            yield common()

    top = (documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "gram").limit(FREQUENT))
    return np.sort(np.array([r["gram"] for r in top.collect()], np.int64).view(np.uint64))


def _signed(documents: DataFrame, size: int, limit: Threshold) -> DataFrame:
    """Each document's set size, a hash of its set, its entries for lists and subsets, and the sketch of a listed set."""
    frequent = _frequent(documents, size)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = distinct_sets(*shingle_hashes(hash_words(batch["text"]), size))
            keys, listed, subsets, sides, sketches = [], [], [], [], []
            for s in sets:
                n = len(s)
                keys.append(int(mix(mix(s + np.uint64(n)).sum(keepdims=True)).view(np.int64)[0]) if n else 0)
                late = np.zeros(n, bool)
                if len(frequent):
                    late = frequent[np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)] == s
                order = np.concatenate([s[~late], s[late]])
                lists = n and n * limit.whole >= limit.part * (limit.boundary + 1)
                listed.append(order[:limit.listed(n)].view(np.int64) if lists else [])
                k, d = _subset_keys(s, limit) if 0 < n <= limit.boundary else ([], [])
                subsets.append(k)
                sides.append(d)
                sketches.append(set_sketch(s) if lists else None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()), pa.array(listed, longs),
                 pa.array(subsets, longs), pa.array(sides, pa.list_(pa.int32())), pa.array(sketches, longs)],
                names=["doc_id", "n", "set_key", "listed", "subsets", "sides", "sketch"])

    return staged(documents.select("doc_id", "text").mapInArrow(sign, SIGNED), "ngram-sets")


def _small_links(signed: DataFrame) -> DataFrame:
    """Links between small sets: each subset's holders are tied to its smallest holder on the other side."""
    entries = signed.where(F.size("subsets") > 0).select(
        "set_key", F.explode(F.arrays_zip("subsets", "sides")).alias("e")).select("set_key", "e.subsets", "e.sides").distinct()
    hubs = entries.groupBy("subsets").agg(F.min(F.when(F.col("sides") <= 0, F.col("set_key"))).alias("smaller"),
                                          F.min(F.when(F.col("sides") >= 0, F.col("set_key"))).alias("larger"))
    other = F.when(F.col("sides") < 0, F.col("larger")).otherwise(F.col("smaller"))
    return entries.join(hubs, "subsets").select(F.col("set_key").alias("a"), other.alias("b")).where("a != b").distinct()


def _verified(pairs: DataFrame, signed: DataFrame, documents: DataFrame, size: int, limit: Threshold) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar enough, compared in full."""
    pairs = staged(pairs, "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    holders = staged(signed.select("doc_id", "set_key").join(sized(staged(wanted, "wanted")), "set_key")
                     .groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "holders")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = distinct_sets(*shingle_hashes(hash_words(batch["text"]), size))
            yield pa.RecordBatch.from_arrays(
                [batch["set_key"], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["set_key", "grams"])

    texts = documents.select("doc_id", "text").join(sized(holders), "doc_id").select("set_key", "text")
    sets = staged(texts.mapInArrow(grams, "set_key long, grams array<long>").dropDuplicates(["set_key"]), "compared-sets")
    side = lambda name: sets.select(F.col("set_key").alias(name), F.col("grams").alias(f"{name}_grams"))
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    return (
        pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
        .where(shared * (limit.part + limit.whole) >= (F.size("a_grams") + F.size("b_grams")) * limit.part).select("a", "b")
    )


def _mixed_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists whose members are in several components, with each member's and the largest one."""
    placed = staged(lists.join(groups, F.col("set_key") == F.col("node"), "left")
                    .select("gram", "at", "set_key", "n", F.coalesce("component", "set_key").alias("part")), "placed-lists")
    majority = (placed.groupBy("gram", "part").agg(F.count("*").alias("members")).groupBy("gram")
                .agg(F.max_by("part", F.struct("members", "part")).alias("most"), F.count("*").alias("parts"))
                .where("parts > 1").select("gram", "most"))
    return staged(placed.join(majority, "gram"), "mixed-lists")


def _met(pairs: DataFrame, limit: Threshold) -> DataFrame:
    """The pairs (a, b) that can be similar, from one row for each list in which a and b meet."""
    places = [F.col(c) for c in ("n", "at", "m", "other_at")]
    return (pairs.where(limit.alike(F.col("n"), F.col("m"))).groupBy("a", "b", "n", "m")
            .agg(F.max(limit.early(*places)).alias("early"), F.max("at").alias("at"), F.max("other_at").alias("other_at"),
                 F.count("*").alias("met"))
            .where(F.col("early") & limit.possible(*places, F.col("met"))).select("a", "b"))


def _near_hubs(stars: DataFrame, sketches: DataFrame, limit: Threshold) -> DataFrame:
    """The pairs (a, b) of a list's member and its hub that can be similar.

    Lists that choose different hubs don't show how often a pair meets, so sketches are compared instead.
    """
    early = limit.early(F.col("n"), F.col("at"), F.col("m"), F.col("other_at"))
    pairs = stars.where(limit.alike(F.col("n"), F.col("m")) & early).select("a", "b", "n", "m").distinct()
    side = lambda name: sketches.select(F.col("set_key").alias(name), F.col("sketch").alias(f"{name}_sketch"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(limit.close(F.col("n"), F.col("a_sketch"), F.col("m"), F.col("b_sketch"))).select("a", "b"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links, starting from those found so far."""
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def similar_documents(documents: DataFrame, size: int, part: int, whole: int) -> DataFrame:
    """Group documents by links of Jaccard similarity >= ``part / whole`` over ``size``-word n-grams.

    Returns one row per input row: doc_id, n_shingles (distinct n-grams; a text with fewer
    words than ``size`` is one n-gram) and component_id, the smallest doc_id that links lead
    to. Null texts and texts without words have no n-grams and link with nothing. Sets are
    told apart by 64-bit hashes.
    """
    limit = Threshold(part, whole)
    signed = _signed(documents, size, limit)
    entries = signed.select(F.posexplode("listed").alias("at", "gram"), "set_key", "n")
    met = entries.groupBy("gram").agg(F.min("set_key").alias("first"), F.max("set_key").alias("last")).where("first != last")
    lists = staged(entries.join(met.select("gram"), "gram").distinct(), "inverted-lists")

    sketches = staged(signed.where("sketch is not null").select("set_key", "sketch").dropDuplicates(["set_key"]), "sketches")

    groups = components(_small_links(signed))
    for again in range(ROUNDS):
        mixed = _mixed_lists(lists, groups)
        # Lists of one group mostly choose the same member, so few pairs are compared. A member with few rarer
        # n-grams before the common one has few changes of its own, so others are the likeliest to be similar to it.
        chance = F.xxhash64("set_key", F.lit(again))
        hubs = mixed.where("part = most").groupBy("gram").agg(
            F.min_by(F.struct("set_key", "n", "at"), chance if again % 2 else F.struct("at", chance)).alias("hub"))
        stars = mixed.where("part != most").join(hubs, "gram").select(
            F.col("set_key").alias("a"), "n", "at", F.col("hub.set_key").alias("b"), F.col("hub.n").alias("m"), F.col("hub.at").alias("other_at"))
        groups = _joined(groups, _verified(_near_hubs(stars, sketches, limit), signed, documents, size, limit))
    mixed = _mixed_lists(lists, groups).join(sketches, "set_key")
    others = mixed.select("gram", F.col("set_key").alias("b"), F.col("n").alias("m"), F.col("at").alias("other_at"), F.col("part").alias("other_part"),
                          F.col("sketch").alias("other_sketch"))
    # Each pair comes once: from the member outside the largest component, or from the smaller of two such.
    crossing = mixed.where("part != most").withColumnRenamed("set_key", "a").join(others, "gram").where(
        (F.col("part") != F.col("other_part")) & ((F.col("other_part") == F.col("most")) | (F.col("a") < F.col("b")))
        & limit.alike(F.col("n"), F.col("m")) & limit.close(F.col("n"), F.col("sketch"), F.col("m"), F.col("other_sketch")))
    pairs = crossing.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), *(
            F.when(F.col("a") < F.col("b"), F.col(x)).otherwise(F.col(y)).alias(x)
            for x, y in (("n", "m"), ("m", "n"), ("at", "other_at"), ("other_at", "at"))))
    groups = _joined(groups, _verified(_met(pairs, limit), signed, documents, size, limit))
    members = staged(signed.select("doc_id", "n", "set_key").join(groups, F.col("set_key") == F.col("node"), "left")
                     .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "set_key").alias("part")), "members")
    first = members.where("n_shingles > 0").groupBy("part").agg(F.min("doc_id").alias("first"))
    return members.join(first, "part", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))


def documents_by_shared_ngrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose sets of four-word n-grams have a similarity of 0.85 or more."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=4, part=85, whole=100)
