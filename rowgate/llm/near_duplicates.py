"""Group documents whose shingle sets are alike, by a Jaccard join that finds every link.

A document's set holds its runs of ``width`` words. Two documents link if their sets' intersection is at least
``threshold`` of their union; components of links are groups. The work goes in steps that each lose no link:

1. A document that lacks a partner has many shingles that occur nowhere else. Half of all shingles, chosen by hash, are
   counted over the corpus, and documents with too few repeated ones are done.
2. Equal sets are one set from here on. A set's shingles are put in order of rarity; linked sets that share any share one
   of the first few, so sets meet in blocks by these. The counted half is enough where linked sets share so many shingles
   that some lie in it; small sets get blocks from the other half too.
3. Near copies share many shingles, so their blocks hold almost the same sets. Blocks with the same centre, the set with
   the smallest hash, are merged.
4. Within a block, some sets in turn are compared with all that lie in other components. Between the components that
   stay, signature trees find the pairs that may link: a node has the OR-combined token bitmaps and the size range of its
   sets, and a pair of nodes is left as soon as the largest possible overlap is too small, or both lie in one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.llm.repeats import mark_repeated
from rowgate.llm.words import mix, split_words, text_slices
from rowgate.workspace import new_run_dir

WIDTH, THRESHOLD = 5, 0.75
#: 64-bit parts of a set's token bitmap, sets in a leaf of a tree, and nodes below each node.
BITMAP_WORDS, LEAF, FANOUT = 16, 16, 8
#: Sets that share this many shingles share one of the counted half: the chance that they don't is that of equal hashes.
SURE_SHARED = 64
#: Sets of a block that are compared with the rest before trees are built.
ROUNDS = 12
#: Sets that one task holds of a block; larger blocks are dealt out as pairs of such parts.
PART_SIZE = 4000
#: Keys with more than this share of all rows are joined by broadcast; there are fewer than its inverse.
HOT_SHARE = 0.001
#: Bits of the filters that tell tasks which ids to take up: 16 MB each, however many ids there are.
FILTER_BITS = 1 << 27


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as ascending hashes, and where each text's begin. A text of fewer words is one shingle."""
    words = split_words(texts)
    found, at = words.grams(width)
    owner = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    whole = []
    for k in short:
        total = np.uint64(words.counts[k])
        for x in words.hashes[words.first[k] : words.first[k + 1]]:
            total = mix(np.array([total ^ x]))[0]
        whole.append(total)
    found, owner = np.append(found, np.array(whole, np.uint64)), np.append(owner, short)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    return found, np.searchsorted(owner, np.arange(len(texts) + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))[first])


def _may_lack(n: Column, threshold: float) -> Column:
    """Shingles of a set of this size that a linked set can lack."""
    return n - F.ceil(n * threshold - 1e-9)


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, digest, n_half, repeated) for each document; ``repeated`` marks the half's shingles found elsewhere."""

    def values(part: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        found, first = shingle_sets(part["text"], width)
        half = (mix(found) & np.uint64(1)) == 0
        inside = np.append(0, np.cumsum(half))[first]
        digest = _sums(mix(found), first) ^ (_sums(mix(found ^ np.uint64(0x5DEECE66D)), first) << np.uint64(1))
        rows = pa.record_batch([part["id"], pa.array(np.diff(first)), pa.array(digest.view(np.int64)), pa.array(np.diff(inside))], names=["id", "n_shingles", "digest", "n_half"])
        return rows, found[half], inside

    kind = docs.schema["id"].dataType.simpleString()
    return mark_repeated(docs, values, f"id {kind}, n_shingles long, digest long, n_half long", hash_bytes=5)


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _id_filter(ids: DataFrame) -> np.ndarray:
    """Bits set at the slots of all ``id`` values. Other ids may share a slot, so it lets too many through, never too few."""
    at = ids.select((_slot("id") + 1).alias("at"))
    rows = at.groupBy((F.bitmap_bucket_number("at") - 1).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, found in rows.toLocalIterator():
        bits[bucket * len(found) : (bucket + 1) * len(found)] = np.frombuffer(found, np.uint8)
    return bits


def _sets(docs: DataFrame, width: int, threshold: float, wanted: np.ndarray, repeated: np.ndarray) -> DataFrame:
    """(id, n, tokens, halves, again) of documents that ``wanted`` lets through.

    ``tokens`` holds packed ascending hashes, ``halves`` the counted half of them and, for sets that may share fewer than
    ``SURE_SHARED`` with a linked one, the other half; ``again`` marks ids that may have several rows. Texts stay in the
    tasks that read them.
    """
    sent = docs.sparkSession.sparkContext.broadcast((wanted, repeated))

    def held(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (x.filter(pa.array(held(sent.value[0], x["slot"].to_numpy()))) for x in batches)
        for part in text_slices(kept, "text"):
            found, first = shingle_sets(part["text"], width)
            half = (mix(found) & np.uint64(1)) == 0
            sets = [found[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            halves = []
            for x, a, b in zip(sets, first[:-1], first[1:], strict=True):
                sides = (half[a:b], ~half[a:b]) if len(x) * threshold < SURE_SHARED else (half[a:b],)
                halves.append([x[side].view(np.int64) for side in sides])
            again = pa.array(held(sent.value[1], part["slot"].to_numpy()))
            columns = [part["id"], pa.array(np.diff(first)), pa.array([x.tobytes() for x in sets], pa.binary()), pa.array(halves, pa.list_(pa.list_(pa.int64()))), again]
            yield pa.record_batch(columns, names=["id", "n", "tokens", "halves", "again"])

    return docs.select("id", "text", _slot("id").alias("slot")).mapInArrow(build, "id long, n long, tokens binary, halves array<array<long>>, again boolean")


def _blocks(sets: DataFrame, threshold: float) -> DataFrame:
    """(token, id): the rarest shingles of each half of a set, as many as a linked set can lack and one more."""
    halves = sets.select("id", (_may_lack(F.col("n"), threshold) + 1).alias("prefix"), F.posexplode("halves").alias("side", "half"))
    tokens = halves.select("id", "side", "prefix", F.size("half").alias("n_half"), F.explode("half").alias("token"))
    counted = tokens.withColumn("held", F.count("*").over(Window.partitionBy("token"))).filter("held > 1")
    mine = Window.partitionBy("id", "side")
    ranked = counted.withColumns({"alone": F.col("n_half") - F.count("*").over(mine), "rank": F.row_number().over(mine.orderBy("held", "token"))})
    return ranked.filter(F.col("alone") + F.col("rank") <= F.col("prefix")).select("token", "id")


def _merged_blocks(blocks: DataFrame) -> DataFrame:
    """(block, id): blocks that have the same centre as one; each pair of sets stays together in one of them."""
    centres = blocks.groupBy("token").agg(F.min_by("id", F.xxhash64("id")).alias("block"), F.count("*").alias("held")).filter("held > 1")
    return blocks.join(centres.select("token", "block"), "token").select("block", "id").distinct()


def _may_link(maps: list[np.ndarray], low: list[np.ndarray], high: list[np.ndarray], bits: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether the largest possible overlap suffices: shingles on a bit that the other side lacks can't be shared."""
    common = np.bitwise_count(maps[0] & maps[1]).sum(1, dtype=np.int64)
    overlap = np.minimum(*(most - np.maximum(0, own - common) for most, own in zip(high, bits, strict=True)))
    return overlap + 1e-9 >= threshold * np.maximum(*low)


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches over links (a, b)."""
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter("a <> b").distinct().checkpoint()
    labels = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "id").checkpoint()
    while True:
        near = edges.join(labels, edges.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        least = labels.join(near, labels.id == near.a).select("id", F.least("component", "near").alias("next"), F.col("component").alias("before"))
        jump = labels.select(F.col("id").alias("at"), F.col("component").alias("far"))
        moved = least.join(jump, least.next == jump["at"]).select("id", F.least("next", "far").alias("component"), "before").checkpoint()
        labels = moved.select("id", "component")
        if moved.filter("component <> before").isEmpty():
            return labels


def _join_hot_keys(rows: DataFrame, values: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row and the number of its rows, ``held``, for each key.

    The rows of a hot key stay where they are, as its few values are sent to all tasks; other keys meet by shuffle.
    """
    hot = F.col("held") > HOT_SHARE * total
    frequent = F.broadcast(values.filter(hot).drop("held"))
    rest = rows.join(frequent, keys, "left_anti").join(values.filter(~hot).drop("held"), keys)
    return rows.join(frequent, keys).unionByName(rest)


class SignatureTree:
    """Levels of nodes over some sets, leaves first; each node has its sets' OR-ed bitmaps, sizes and component."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> None:
        bits = np.bitwise_count(bitmaps).sum(1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, bits, groups, groups)]
        step = LEAF
        while len(self.levels[-1][0]) > 1:
            maps, low, high, least, first, last = self.levels[-1]
            at = np.arange(0, len(maps), step)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.minimum.reduceat(least, at), np.minimum.reduceat(first, at), np.maximum.reduceat(last, at)))
            step = FANOUT

    def pairs_with(self, other: SignatureTree, threshold: float) -> np.ndarray:
        """Pairs of sets, one of each tree, that may link and lie in different components."""
        height = max(len(self.levels), len(other.levels))
        pairs = np.zeros((1, 2), np.int64)
        for level in range(height - 1, -1, -1):
            mine, its = (min(level, len(x.levels) - 1) for x in (self, other))
            kept = []
            for part in np.array_split(pairs, max(1, len(pairs) // 100_000)):
                a, b = ([y[part[:, k]] for y in tree.levels[at]] for k, (tree, at) in enumerate(((self, mine), (other, its))))
                one = (a[4] == a[5]) & (b[4] == b[5]) & (a[4] == b[4])
                kept.append(part[~one & _may_link(*([a[k], b[k]] for k in range(4)), threshold)])
            pairs = np.concatenate(kept)
            if level:
                pairs = self._below(pairs, 0, self, level)
                pairs = self._below(pairs, 1, other, level)
        return pairs

    @staticmethod
    def _below(pairs: np.ndarray, side: int, tree: SignatureTree, level: int) -> np.ndarray:
        """Replace the nodes of one side by those below them."""
        if level >= len(tree.levels):
            return pairs
        step = LEAF if level == 1 else FANOUT
        first = pairs[:, side] * step
        many = np.minimum(step, len(tree.levels[level - 1][0]) - first)
        out = np.repeat(pairs, many, axis=0)
        out[:, side] = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        return out


class _Block:
    """Sets that may link, and the components that their links make so far."""

    def __init__(self, ids: np.ndarray, tokens: list[bytes], threshold: float) -> None:
        self.ids, self.threshold = ids, threshold
        self.sizes = np.array([len(x) // 8 for x in tokens], np.int64)
        self.first = np.append(0, np.cumsum(self.sizes))
        self.tokens = np.frombuffer(b"".join(tokens), np.uint64)
        self.groups = np.arange(len(ids))
        self.links: list[tuple[int, int]] = []

    def bitmaps(self, which: np.ndarray) -> np.ndarray:
        bits = np.zeros((len(which), 64 * BITMAP_WORDS), bool)
        at = _spread(self.first[which], self.sizes[which])
        bits[np.repeat(np.arange(len(which)), self.sizes[which]), ((self.tokens[at] >> np.uint64(20)) % np.uint64(bits.shape[1])).astype(np.int64)] = True
        return np.packbits(bits, axis=1).view(np.uint64)

    def compare(self, centre: int, others: np.ndarray) -> None:
        """Link a set with those of the others that are like it, and join their components."""
        n = self.sizes[centre]
        others = others[np.minimum(self.sizes[others], n) + 1e-9 >= self.threshold * np.maximum(self.sizes[others], n)]
        for part in np.array_split(others, max(1, self.sizes[others].sum() // 2_000_000)):
            if not len(part):
                continue
            own = self.tokens[self.first[centre] : self.first[centre + 1]]
            held = self.tokens[_spread(self.first[part], self.sizes[part])]
            found = own[np.minimum(np.searchsorted(own, held), n - 1)] == held
            common = np.add.reduceat(found, np.cumsum(self.sizes[part]) - self.sizes[part], dtype=np.int64)
            linked = part[common + 1e-9 >= self.threshold * (n + self.sizes[part] - common)]
            if len(linked):
                _, each = np.unique(self.groups[linked], return_index=True)  # one link to each component is enough
                self.links += [(centre, int(x)) for x in linked[each]]
                self.groups[np.isin(self.groups, self.groups[linked])] = self.groups[centre]

    def link_all(self, parts: np.ndarray) -> None:
        """Find links until every two sets that link lie in one component. Sets of two ``parts`` need no links within one."""
        random = np.random.default_rng(len(self.ids))
        for centre in random.permutation(len(self.ids))[:ROUNDS].tolist():
            self.compare(centre, np.flatnonzero(self.groups != self.groups[centre]))
        order = np.lexsort((self.sizes, self.groups))
        sides = [order[parts[order] == x] for x in np.unique(parts)]
        trees = [SignatureTree(self.bitmaps(x), self.sizes[x], self.groups[x]) for x in sides]
        pairs = trees[0].pairs_with(trees[-1], self.threshold)
        a, b = sides[0][pairs[:, 0]], sides[-1][pairs[:, 1]]
        held = np.bincount(self.groups)
        swap = held[self.groups[a]] > held[self.groups[b]]  # the set of the smaller component is compared with many
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        centres, first = np.unique(a, return_index=True)
        for centre, others in zip(centres.tolist(), np.split(b, first[1:]), strict=True) if len(centres) else ():
            others = np.unique(others)
            self.compare(centre, others[self.groups[others] != self.groups[centre]])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all items of ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _links(blocks: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join all sets of each block (block, id) that linked sets lead to."""
    sizes = blocks.groupBy("block").agg(F.ceil(F.count("*") / PART_SIZE).cast("int").alias("parts"))
    # a part meets every part, itself included; the smaller number comes first
    members = blocks.join(sizes, "block").withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("block", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", "id")

    def find(part: pa.Table) -> pa.Table:
        block = _Block(part["id"].to_numpy(), part["tokens"].to_pylist(), threshold)
        block.link_all(part["own"].to_numpy())
        found = block.ids[np.array(block.links, np.int64).reshape(-1, 2)]
        return pa.table({"a": pa.array(found[:, 0], pa.int64()), "b": pa.array(found[:, 1], pa.int64())})

    return dealt.join(sets.select("id", "tokens"), "id").groupBy("block", "left", "right").applyInArrow(find, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of each document: its id under its name, ``n_shingles`` and ``component_id``, one row for each input row.

    ``component_id`` is the smallest id that links lead to, itself included. A-Z count as a-z; white space separates
    words. Null and empty texts have no shingles and link with nothing; a text of fewer than ``width`` words is one
    shingle. Ids are 64-bit integers; rows that repeat an id are one node of the links, so their groups are joined. Rows
    without an id get no group. Other columns are left out. ``threshold`` has to exceed one half. Intermediate tables lie
    in folders under ``spark.checkpoint.dir`` that the result reads.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))

    def stored(table: DataFrame, name: str) -> DataFrame:
        where = new_run_dir(spark, name)
        table.write.parquet(where)
        return spark.read.parquet(where)

    suspect = (F.col("n_shingles") > 0) & (F.length("repeated") / 4 >= F.col("n_half") - _may_lack(F.col("n_shingles"), threshold))
    profiles = stored(_profiles(keyed, width).select("id", "n_shingles", "digest", suspect.alias("suspect")), "profiles")
    suspects = profiles.filter("suspect and id is not null").select("id", "digest", "n_shingles")
    n_suspects = suspects.count()
    same = stored(suspects.groupBy("digest", "n_shingles").agg(F.min("id").alias("first"), F.count("*").alias("held")), "same")
    copies = stored(_join_hot_keys(suspects, same, ["digest", "n_shingles"], n_suspects).select("id", "first"), "copies")
    firsts = same.select(F.col("first").alias("id")).distinct()
    repeated = suspects.groupBy("id").count().filter("count > 1")
    found = stored(_sets(keyed.filter("id is not null"), width, threshold, _id_filter(firsts), _id_filter(repeated)), "sets")
    sets = found.filter("not again").unionByName(found.filter("again").dropDuplicates(["id", "tokens"]))

    blocks = stored(_blocks(sets, threshold).join(firsts, "id", "left_semi"), "blocks")
    links = stored(_links(_merged_blocks(blocks), sets, threshold), "links")
    # an id with one text has the group of that text's first id; one with several joins the groups of all
    bridges = copies.join(repeated.select("id"), "id", "left_semi").select(F.col("first").alias("a"), F.col("id").alias("b"))
    groups = components(links.unionByName(bridges)).withColumnsRenamed({"id": "first"})
    sizes = same.groupBy("first").agg(F.sum("held").alias("held"))
    labels = sizes.join(groups, "first", "left").select("first", F.coalesce("component", "first").alias("component"), "held")
    found = _join_hot_keys(copies, stored(labels, "labels"), ["first"], n_suspects).groupBy("id").agg(F.min("component").alias("component"))
    return profiles.join(found, "id", "left").select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
