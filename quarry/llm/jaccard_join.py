"""Exact similarity join of documents on word shingles, by a partition of the shingle universe.

Sets with a Jaccard similarity of at least t differ in at most H = (1-t)/(1+t) * (|r|+|s|)
shingles. Sets of like size (a size band) have the universe cut into the same segments by
hash. If a set's segments can together absorb more than H differences, it shares one of
them with every similar set:

- a segment of three or more shingles is indexed with all its one-deletion neighbours and
  absorbs two differences, because a single difference still leaves a common key;
- in bands of large sets, and for segments of two shingles, only the segment itself is
  indexed, which costs one key and absorbs one difference;
- shorter segments are too common to be worth a key and absorb none.

Segments are taken in order until they absorb enough, so most sets index a part of theirs.
Shingles that many documents hold would make costly keys, so the universe leaves them out;
a set that has too few others is also indexed over the whole universe. Pairs that share a
key are verified on their full sets: first every document against the smallest one under
the key, next those still apart from it against one of their own, then only those pairs
that are still apart and whose parity bitmaps leave open that they are similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import batches as arrow
from quarry.llm import rolling
from quarry.llm.components import components
from quarry.session import checkpoint_root, scratch_path, ship_package

# Words of a shingle.
WORDS = 5
# ASCII white space becomes a space and A-Z become a-z; all other bytes stay.
NORMAL = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
PIECE = 1 << 20
# Sets below this size are indexed with one-deletion neighbours.
LARGE = 512
# A shingle is common if at least this share of the documents holds it. There are at most
# (mean set size / COMMON) such shingles, whatever the number of documents.
COMMON = 0.001
# Memory in which the bitmaps of one key's documents are compared with each other.
PAIR_BYTES = 1 << 24
STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def _pieces(text: bytes) -> Iterator[bytes]:
    """A normalised text cut at spaces into parts of about PIECE bytes."""
    start = 0
    while len(text) - start > PIECE:
        cut = text.rfind(b" ", start, start + PIECE)
        cut = cut if cut > start else text.find(b" ", start + PIECE)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles.

    A text of fewer than WORDS words has one shingle, all its words; one without words has none.
    """
    parts, owner = [], []
    for i, text in enumerate(texts):
        for part in _pieces(text.translate(NORMAL)):
            parts.append(part + b" ")
            owner.append(i)
    waiting: list[np.ndarray] = []
    current = 0
    for low, high in arrow.chunks(parts, PIECE):
        buffer = np.frombuffer(b" " + b"".join(parts[low:high]), np.uint8)
        blank = buffer == 32
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        words = rolling.slices(rolling.prefixes(buffer), starts, ends)
        cuts = np.searchsorted(starts, np.cumsum([1] + [len(part) for part in parts[low:high]]))
        for i, begin, end in zip(owner[low:high], cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            while current < i:
                yield _shingles(waiting)
                waiting, current = [], current + 1
            waiting.append(words[begin:end])
    while current < len(texts):
        yield _shingles(waiting)
        waiting, current = [], current + 1


def _shingles(parts: list[np.ndarray]) -> np.ndarray:
    words = parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.uint64)])
    size = min(WORDS, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    hashes = np.full(count, size, np.uint64)
    for i in range(size):
        hashes = hashes * STEP + words[i : i + count]
    return np.unique(rolling.mix(hashes))


def largest_difference(size: int, other: int, percent: int) -> int:
    """Most shingles by which similar sets of these sizes differ."""
    return (100 - percent) * (size + other) // (100 + percent)


def _allocate(tokens: np.ndarray, band: int, universe: int, needed: int) -> tuple[np.ndarray, bool]:
    """Keys of the first segments that absorb ``needed`` differences, and whether they do."""
    deletions = 1 << band < LARGE
    segments = max(2, round((1 << band) / (2.6 if deletions else 1.4)))
    salted = rolling.mix(tokens + np.uint64(band * 4 + universe + 1))
    segment = ((salted >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    sizes = np.bincount(segment, minlength=segments)
    absorbed = np.where(sizes >= 3, 2 if deletions else 1, np.where(sizes == 2, 1, 0))
    total = np.cumsum(absorbed)
    last = int(np.searchsorted(total, needed))
    order = np.argsort(segment, kind="stable")
    inside = np.flatnonzero(sizes)
    salted = rolling.mix(salted * STEP)
    sums = np.zeros(segments, np.uint64)
    if len(order):
        sums[inside] = np.add.reduceat(salted[order], np.cumsum(sizes[inside]) - sizes[inside])
    name = np.arange(segments, dtype=np.uint64) * STEP + np.uint64(band * 4 + universe)
    chosen = np.flatnonzero((absorbed > 0) & (np.arange(segments) <= last))
    keys = [sums[chosen] + name[chosen]]
    if deletions:
        own = (sizes[segment] >= 3) & (segment <= last)
        keys.append(sums[segment[own]] - salted[own] + name[segment[own]])
    return rolling.mix(np.concatenate(keys)), last < segments


def index_keys(tokens: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two sets of the given similarity, if not equal, share at least one."""
    size = len(tokens)
    keys = []
    rare = tokens[~np.isin(tokens, common, assume_unique=True)] if len(common) else tokens
    top = size.bit_length() - 1
    for band in (top, top - 1):
        larger_only = band < top
        if band < 0 or larger_only and size * percent > (100 << top):
            continue
        needed = largest_difference(size, size if larger_only else size * 100 // percent, percent) + 1
        if needed == 1:  # only equal sets are similar
            continue
        for universe, members in enumerate((rare, tokens)):
            found, enough = _allocate(members, band, universe, needed)
            keys.append(found)
            if enough:
                break
        else:
            # Too few segments even so: of similar sets, the smallest hashes have one in common.
            keys.append(rolling.mix(tokens[:needed] + np.uint64(band * 4 + 3)))
    return np.unique(np.concatenate(keys)) if keys else tokens[:0]


def parity_marks(tokens: np.ndarray) -> np.ndarray:
    """A bitmap in which every hash flips one bit; it has four to eight bits for each hash.

    Two sets differ in at least as many hashes as their bitmaps differ in bits. Joining the
    halves of a bitmap by exclusive or gives the bitmap of half the size.
    """
    bits = 1 << max(6, (4 * len(tokens)).bit_length())
    flips = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(bool)).view(np.uint64)


def _folded(marks: list[bytes]) -> np.ndarray:
    """Bitmaps of several sets, halved until they have one size."""
    words = min(map(len, marks)) // 8
    rows = []
    for value in marks:
        row = np.frombuffer(value, np.uint64)
        while len(row) > words:
            row = row[: len(row) // 2] ^ row[len(row) // 2 :]
        rows.append(row)
    return np.array(rows)


def _rival_pairs(percent: int):
    """Pairs in different components that share a key and that their bitmaps don't rule out."""

    def run(table: pa.Table) -> pa.Table:
        key, doc, part, away, done, size = (table[name].to_numpy() for name in ("key", "doc_id", "part", "away", "done", "size"))
        marks = table["marks"].combine_chunks()
        order = np.argsort(key, kind="stable")
        order = order[~done[order]]
        _, begin, count = np.unique(key[order], return_index=True, return_counts=True)
        live = np.add.reduceat(away[order].astype(int), begin) if len(order) else count
        found = [np.empty((0, 2), np.int64)]
        for start, n in zip(begin[(live > 0) & (count > 1)].tolist(), count[(live > 0) & (count > 1)].tolist(), strict=True):
            rows = order[start : start + n]
            bitmap = _folded(marks.take(pa.array(rows)).to_pylist())
            left_over = np.flatnonzero(away[rows])
            # Each block holds one row of differing bits for every pair in it.
            for block in np.array_split(left_over, len(left_over) * bitmap.nbytes // PAIR_BYTES + 1):
                differ = np.bitwise_count(bitmap[block][:, None] ^ bitmap[None]).sum(-1, dtype=np.int64)
                a, b = rows[block][:, None], rows[None]
                possible = differ * (100 + percent) <= (100 - percent) * (size[a] + size[b])
                left, right = np.nonzero(possible & (part[a] != part[b]))
                found.append(np.sort(np.column_stack([doc[rows[block[left]]], doc[rows[right]]]), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return run


def _digest(tokens: np.ndarray) -> bytes:
    return blake2b(tokens.tobytes(), digest_size=16).digest()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set, as its size, a digest and the packed hashes."""
    for batch in batches:
        rows = list(shingle_sets(arrow.texts(batch["text"])))
        columns = [batch["doc_id"], pa.array(map(len, rows), pa.int64()), pa.array(map(_digest, rows), pa.binary()), pa.array([r.tobytes() for r in rows], pa.binary()), pa.array([parity_marks(r).tobytes() for r in rows], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "size", "digest", "tokens", "marks"])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = list(shingle_sets(arrow.texts(batch["text"])))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, rows), pa.int64()), pa.array(map(_digest, rows), pa.binary())], names=["doc_id", "size", "digest"])


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that enough documents of a batch hold, with their number."""
    for batch in batches:
        distinct = {_digest(tokens): tokens for tokens in shingle_sets(arrow.texts(batch["text"]))}
        tokens, counts = np.unique(np.concatenate([*distinct.values(), np.empty(0, np.uint64)]), return_counts=True)
        often = counts >= max(3, COMMON * batch.num_rows / 2)
        yield pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(counts[often])], names=["token", "n"])


def common_shingles(documents: DataFrame) -> np.ndarray:
    """Sorted hashes of the shingles that many documents hold; their number has a fixed bound.

    They only decide which keys are worth indexing, so a batch may overlook what is rare there.
    """
    total = documents.count()
    counts = documents.select(F.col("text").cast("string")).mapInArrow(_frequent, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= max(20, COMMON * total)).select("token").toArrow()
    return np.sort(rows["token"].to_numpy().view(np.uint64))


def _entries(common, percent: int, slots: int):
    """For each slot the keys of a batch: 48 bits of hash and 16 bits that number the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1 << 16):
                batch = whole.slice(start, 1 << 16)
                first: dict[bytes, int] = {}
                sets = {}
                for doc_id, tokens in zip(batch["doc_id"].to_pylist(), shingle_sets(arrow.texts(batch["text"])), strict=True):
                    digest = _digest(tokens)
                    if digest not in first:
                        sets[digest] = index_keys(tokens, common.value, percent)
                    first[digest] = min(doc_id, first.get(digest, doc_id))
                doc_ids = np.array(list(first.values()), np.int64)
                digests = np.array([int.from_bytes(d[:8], "little") for d in first], np.uint64)
                entries = np.concatenate([(keys & ~np.uint64(0xFFFF)) | np.uint64(i) for i, keys in enumerate(sets.values())] or [np.empty(0, np.uint64)])
                entries.sort()
                cuts = np.append(np.searchsorted(entries, np.array([(s << 64) // slots for s in range(slots)], np.uint64)), len(entries))
                rows = []
                for slot in np.flatnonzero(np.diff(cuts)).tolist():
                    own = entries[cuts[slot] : cuts[slot + 1]]
                    used, number = np.unique(own & np.uint64(0xFFFF), return_inverse=True)
                    rows.append((slot, ((own & ~np.uint64(0xFFFF)) | number.astype(np.uint64)).tobytes(), doc_ids[used.astype(int)].tobytes(), digests[used.astype(int)].tobytes()))
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)], names=["slot", "entries", "doc_ids", "digests"])

    return run


def _groups(table: pa.Table) -> pa.Table:
    """Documents with different sets that share a key, each beside the smallest of them."""
    keys, docs, digests = [], [], []
    for entries, doc_ids, digest in zip(*(table[name].to_pylist() for name in ("entries", "doc_ids", "digests")), strict=True):
        entries = np.frombuffer(entries, np.uint64)
        number = (entries & np.uint64(0xFFFF)).astype(np.int64)
        keys.append(entries >> np.uint64(16))
        docs.append(np.frombuffer(doc_ids, np.int64)[number])
        digests.append(np.frombuffer(digest, np.uint64)[number])
    key, doc, digest = map(np.concatenate, (keys, docs, digests))
    again = np.isin(key, key_twice(key))
    key, doc, digest = key[again], doc[again], digest[again]
    order = np.lexsort((doc, digest, key))
    key, doc, digest = key[order], doc[order], digest[order]
    single = np.concatenate([[True], (key[1:] != key[:-1]) | (digest[1:] != digest[:-1])])[: len(key)]
    key, doc = key[single], doc[single]
    _, begin, size = np.unique(key, return_index=True, return_counts=True)
    pivot = np.repeat(np.minimum.reduceat(doc, begin), size) if len(key) else doc
    several = np.repeat(size, size) > 1
    return pa.table({"key": pa.array(key[several].view(np.int64)), "doc_id": pa.array(doc[several]), "pivot": pa.array(pivot[several])})


def key_twice(keys: np.ndarray) -> np.ndarray:
    """The values that occur more than once."""
    ordered = np.sort(keys)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                a, b = (np.frombuffer(value.as_buffer(), np.uint64) for value in (left, right))
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    sizes = sets.select("doc_id", "size")
    fitting = (
        pairs.join(sizes.toDF("a", "size_a"), "a")
        .join(sizes.toDF("b", "size_b"), "b")
        .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
    )
    tokens = sets.select("doc_id", "tokens")
    filled = fitting.select("a", "b").join(tokens.toDF("a", "left"), "a").join(tokens.toDF("b", "right"), "b")
    return filled.select("a", "b", "left", "right").mapInArrow(_similar(percent), "a long, b long")


def _apart(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """The keys whose documents are not yet in one component.

    Each document comes with its component ``part``, and ``home``, that of the smallest under the key.
    """
    part = F.coalesce("component", "doc_id")
    placed = groups.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "doc_id", "pivot", part.alias("part"))
    keys = placed.groupBy("key").agg(F.max(F.when(F.col("doc_id") == F.col("pivot"), F.col("part"))).alias("home"), F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"))
    return placed.join(keys.where("n > 2 and low <> high").select("key", "home"), "key")


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``percent`` / 100.

    Takes ``doc_id`` and ``text``. Words are separated by ASCII white space, A-Z count as
    a-z, and a set holds the distinct shingles of five words (all words, if fewer). Returns
    ``doc_id, n_shingles, component_id``, the last being the smallest id that links reach.
    Texts without words are linked with nothing. Rows without an id are left out; rows that
    share an id count as one document in the links.
    """
    spark = documents.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    common = spark.sparkContext.broadcast(common_shingles(documents))
    entries = documents.mapInArrow(_entries(common, percent, arrow.partitions(spark)), "slot int, entries binary, doc_ids binary, digests binary")
    path = scratch_path(spark, "shared-keys")
    entries.groupBy("slot").applyInArrow(_groups, "key long, doc_id long, pivot long").write.parquet(path)
    groups = spark.read.parquet(path)
    path = scratch_path(spark, "candidate-sets")
    documents.join(groups.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, size long, digest binary, tokens binary, marks binary").write.parquet(path)
    sets = spark.read.parquet(path)

    # First each document against the smallest one that shares a key with it.
    labels = components(_verified(groups.where("doc_id <> pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct(), sets, percent))
    # The smallest may be unlike a large group of similar documents: next one of those left over, against the others.
    others = _apart(groups, labels).where("part <> home")
    chosen = others.groupBy("key").agg(F.min(F.struct(F.xxhash64("doc_id").alias("order"), "doc_id", "part")).alias("chosen"))
    again = others.join(chosen, "key").where("part <> chosen.part").select(F.col("chosen.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    labels = components(_verified(again, sets, percent).union(labels))
    # Then whatever shares a key and is not yet in one component.
    rivals = _apart(groups, labels).join(sets.select("doc_id", "size", "marks"), "doc_id")
    rivals = rivals.select(F.pmod(F.xxhash64("key"), F.lit(arrow.partitions(spark))).alias("slot"), "key", "doc_id", "part", (F.col("part") != F.col("home")).alias("away"), (F.col("doc_id") == F.col("pivot")).alias("done"), "size", "marks")
    pairs = rivals.groupBy("slot").applyInArrow(_rival_pairs(percent), "a long, b long").distinct()
    labels = components(_verified(pairs, sets, percent).union(labels))

    sizes = documents.mapInArrow(_sizes, "doc_id long, size long, digest binary")
    equal = sizes.groupBy("digest").agg(F.min("doc_id").alias("node"))
    return (
        sizes.join(equal, "digest")
        .join(labels, "node", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "node")).alias("component_id"))
    )
