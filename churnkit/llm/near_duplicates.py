"""Groups of near-duplicate documents by a chosen-path set similarity join.

Every document is a set of word shingles.  Documents walk down several
independent trees: a node branches on one minwise value of the set, so similar
sets tend to stay together.  A node small enough is compared exhaustively; a
larger one branches again.  Several trees make it likely that a pair at the
threshold meets in one of them (``1 - (1 - s**2)**trees`` for similarity ``s``
after two branchings: 0.9999 for 0.85 and 8 trees).  Every reported link is
confirmed on the full shingle sets.

A large node is searched twice.  First its sets meet a few others and some
shared pivots, which joins the copies of one text at the cost of the node's
size.  Then only sets that are still apart branch again, each several ways at
once, so that a pair's meetings don't get fewer with depth, and all that remains
is compared without any cut.  Texts that are all nearly as similar as the
threshold, yet not linked, can't be told apart by branching: comparing them
takes time in proportion to their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.components import components
from churnkit.llm.storage import numbered, read_table, stored
from churnkit.llm.words import WHITE_SPACE, chunks, mix, shingle_hashes, texts_of, word_hashes, word_table

TREES = 8
#: Minwise values of a set, and those that a tree branches on at first.
VALUES, DEPTH = 64, 2
#: Largest node that is compared exhaustively.
NODE = 64
#: Sets of a part in the second search, and the ways in which it branches each set, on so many minwise values each.
PART, WAYS, STEP = 256, 3, 3
#: Standard errors by which an estimate may fall short of the threshold and still be confirmed.
MARGIN = 3.5

_SEEDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_PIVOTS = (0, -1, 0x5555555555555555, 0x3333333333333333)


def _minwise(shingles: np.ndarray) -> np.ndarray:
    """The set's 32-bit minwise values."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[None, at:at + 4096] * _SEEDS[:, None]).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketches(size: int):
    table = word_table(WHITE_SPACE)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for first, last in chunks(texts):
                words, bounds = word_hashes(texts[first:last], table)
                shingles, begins = shingle_hashes(words, bounds, size)
                counts, digests, values = [], [], []
                for a, b in zip(begins[:-1], begins[1:], strict=True):
                    own = np.unique(shingles[a:b])
                    counts.append(len(own))
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    values.append(_minwise(own).tolist() if len(own) else None)
                yield pa.record_batch([batch.column(0).slice(first, last - first).cast(pa.int64()),
                                       pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                       pa.array(values, pa.list_(pa.int32()))],
                                      ["id", "n_shingles", "digest", "minwise"])
    return sketch


def _first_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, id`` of the sets to compare first, and ``id, tree, node`` of the sets in large nodes.

    Small nodes are compared as they are.  Large ones are dealt into parts of
    bounded size, each with the node's pivots, which hold its copies together.
    """
    def start(t: int):
        own = [F.col("minwise")[t * VALUES // TREES + d] for d in range(DEPTH)]
        return F.struct(F.lit(t).alias("tree"), F.xxhash64(F.lit(t), *own).alias("node"))

    rows = sets.select("id", F.explode(F.array(*map(start, range(TREES)))).alias("at")).select("id", "at.*")
    rows = stored(rows.join(rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node"), "nodes")
    large = rows.where(F.col("n") > NODE)
    parts = F.ceil(F.col("n") / NODE)
    pivots = [F.min(F.col("id").bitwiseXOR(F.lit(p))).bitwiseXOR(F.lit(p)) for p in _PIVOTS]
    nodes = large.groupBy("node").agg(F.max("n").alias("n"), F.array(*pivots).alias("pivots"))
    return (rows.where(F.col("n") <= NODE).select("node", "id")
            .union(large.select(F.xxhash64("node", F.pmod(F.xxhash64("id", "tree"), parts)).alias("node"), "id"))
            .union(nodes.select("pivots", "node", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
                   .select(F.xxhash64("node", "part").alias("node"), F.explode("pivots").alias("id")))
            .distinct(), large.select("id", "tree", "node"))


def _parts_of_large_nodes(rows: DataFrame) -> DataFrame:
    """``node, id, component, minwise`` of parts in which the sets of ``rows (id, tree, node, component, minwise)`` meet those of other components.

    Sets outside a node's main component meet all others, its members don't
    meet each other: few outsiders cost no more than the node's size.
    """
    def counted(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node").agg(
            F.sum("n").alias("n"), F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("apart"))
        return stored(rows.join(sizes.where("apart > 0"), "node"), "large-nodes")

    def pairs(rows: DataFrame) -> int:
        return rows.agg(F.sum("apart")).first()[0] or 0

    def branch(way: int):
        first = F.col("tree") * (VALUES // TREES) + DEPTH + STEP * (level * WAYS + way)
        return F.xxhash64("node", F.lit(way), *(F.get("minwise", (first + k) % VALUES) for k in range(STEP)))

    rows, ready, level = counted(rows), [], 0
    while True:
        ready.append(rows.where(F.col("apart") <= PART))
        rows = rows.where(F.col("apart") > PART)
        before = pairs(rows)
        if not before:
            break
        below = counted(rows.select("id", "tree", "component", "minwise", F.explode(F.array(*map(branch, range(WAYS)))).alias("node")))
        if pairs(below) >= before:  # Branching saves nothing here.
            ready.append(rows)
            break
        rows, level = below, level + 1

    rows = reduce(DataFrame.unionByName, ready)
    across, down = F.ceil(F.col("n") / PART), F.ceil(F.col("apart") / PART)
    column, row = F.pmod(F.xxhash64("id", F.lit("column")), across), F.pmod(F.xxhash64("id", F.lit("row")), down)

    def all_of(n):
        return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))

    met = rows.select("node", "id", "component", "minwise", column.alias("column"), all_of(down).alias("row"))
    meeting = rows.where("component <> main").select("node", "id", "component", "minwise", all_of(across).alias("column"), row.alias("row"))
    return met.union(meeting.select(*met.columns)).select(F.xxhash64("node", "column", "row").alias("node"), "id", "component", "minwise").dropDuplicates(["node", "id"])


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables cut only where the first column, by which the rows are sorted, changes."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys != keys[-1], False)) if keys[0] == keys[-1] else int(np.flatnonzero(keys != keys[-1])[-1]) + 1
        if cut:
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = [batch.slice(cut)]
        elif rest and rest[-1].column(0)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(rest)
            rest = [batch]
        else:
            rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest)


def _roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """The smallest position connected with each of ``n`` positions."""
    root = np.arange(n)
    while len(pairs):
        before = root.copy()
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        np.minimum.at(root, pairs[:, 0], low)
        np.minimum.at(root, pairs[:, 1], low)
        root = root[root]
        if (root == before).all():
            break
    return root


def _alike(least: float):
    """Members of a node that seem to be connected by similar pairs of different components, as sorted lists."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            nodes, ids = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            component = rows.column(2).to_numpy()
            values = rows.column(3).combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            found = []
            cuts = np.flatnonzero(np.diff(nodes)) + 1
            begins, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(ids)]])
            pairs = begins[ends - begins == 2]
            near = ((values[pairs] == values[pairs + 1]).mean(axis=1) >= least) & (component[pairs] != component[pairs + 1])
            found += np.sort(np.stack([ids[pairs[near]], ids[pairs[near] + 1]], axis=1), axis=1).tolist()
            for a, b in zip(begins[ends - begins > 2], ends[ends - begins > 2], strict=True):
                own, label = values[a:b], component[a:b]
                same = np.argwhere(np.triu(((own[:, None] == own[None]).mean(axis=2) >= least) & (label[:, None] != label[None]), 1))
                root = _roots(b - a, same)
                for r in np.unique(root[same[:, 0]]) if len(same) else ():
                    found.append(sorted(ids[a:b][root == r].tolist()))
            yield pa.record_batch([pa.array(found, pa.list_(pa.int64()))], ["ids"])
    return compare


def _confirmed(size: int, percent: int):
    """Links between sets of a group that pass on the full sets; each points at its cluster's first member."""
    table = word_table(WHITE_SPACE)

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            groups, ids, texts = rows.column(0).to_numpy(), rows.column(1).to_numpy(), rows.column(2).combine_chunks()
            links = []
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(ids)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                words, bounds = word_hashes(texts_of(texts.slice(a, b - a)), table)
                shingles, begins = shingle_hashes(words, bounds, size)
                sets = [np.unique(shingles[i:j]) for i, j in zip(begins[:-1], begins[1:], strict=True)]
                sizes = np.array([len(s) for s in sets])
                common = _common(sets)
                pairs = np.argwhere(np.triu(100 * common >= percent * (sizes[:, None] + sizes[None] - common), 1))
                root, own = _roots(b - a, pairs), ids[a:b]
                links += [(x, y) for x, y in zip(own.tolist(), own[root].tolist(), strict=True) if x != y]
            yield pa.record_batch([pa.array([x for x, _ in links], pa.int64()), pa.array([y for _, y in links], pa.int64())], ["a", "b"])
    return confirm


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from a membership matrix built a slice of shingles at a time."""
    if len(sets) == 2:
        both = np.concatenate(sets)
        both.sort()
        n = int((both[1:] == both[:-1]).sum())
        return np.array([[len(sets[0]), n], [n, len(sets[1])]])
    distinct, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for at in range(0, len(distinct), 1 << 14):
        a, b = np.searchsorted(column, [at, at + (1 << 14)])
        member = np.zeros((len(sets), 1 << 14), np.float32)
        member[row[a:b], column[a:b] - at] = 1
        common += np.rint(member @ member.T).astype(np.int64)
    return common


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` of every document.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id that can be reached over links.  Words are split at ASCII white
    space and A-Z is folded.  A text with fewer words is one shingle; an empty
    or NULL text has none and stays alone.  Ids are integers, unique and not
    NULL.  An empty table gives an empty result, and other columns are ignored.

    Equal sets are joined first by their digest, so a group of exact copies
    costs one comparison, however large it is.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(_sketches(words), "id long, n_shingles long, digest binary, minwise array<int>"), "sketches")
    classes = stored(sketches.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id")), "classes")
    sets = sketches.join(classes.select("id"), "id", "left_semi").select("id", "minwise")

    error = np.sqrt(percent / 100 * (1 - percent / 100) / len(_SEEDS))

    def links_in(nodes: DataFrame) -> DataFrame | None:
        groups = (nodes.select("node", "id", "component", "minwise").repartition("node").sortWithinPartitions("node")
                  .mapInArrow(_alike(percent / 100 - MARGIN * error), "ids array<long>").distinct())
        members = stored(groups.select(F.xxhash64("ids").alias("group"), F.explode("ids").alias("id")), "members")
        return None if members.isEmpty() else (
            docs.join(members.hint("shuffle_hash"), "id").select("group", "id", "text")
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(_confirmed(words, percent), "a long, b long"))

    small, large = _first_nodes(sets)
    links = links_in(small.join(sets, "id").withColumn("component", F.col("id")))
    found = components(links if links else docs.sparkSession.createDataFrame([], "a long, b long")).withColumnRenamed("node", "id")
    if not large.isEmpty():
        # From here on the few sets concerned carry their minwise values with them.
        apart = large.join(sets.join(found, "id", "left"), "id").withColumn("component", F.coalesce("component", "id"))
        more = links_in(_parts_of_large_nodes(apart))
        if more:
            found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more)).withColumnRenamed("node", "id")
    labels = (classes.join(found, "id", "left")
              .select("digest", F.coalesce("component", "id").alias("component")))
    return (sketches.select("id", "n_shingles", "digest").join(labels, "digest", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, that with the smallest id, with all its columns.

    Ids may repeat or be NULL; a row without an id is kept only if its group has no other.
    """
    rows = numbered(docs, "numbered")
    found = near_duplicates(rows, "_row", text_col, words, percent).join(rows.select(F.col("_row").alias("id"), F.col(id_col).alias("own")), "id")
    first = F.min(F.struct(F.col("own").isNull().alias("none"), "own", "id"))
    kept = found.groupBy("component_id").agg(first.alias("first")).select(F.col("first.id").alias("_row"))
    return rows.join(kept.hint("shuffle_hash"), "_row", "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its 3-word shingle set and its group at similarity 0.85.

    ``kept`` marks the one document of each group that a corpus should keep.
    """
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs, words=3, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
