"""An exact Jaccard self-join on word n-grams using vertical partitioning (based on Rong et al., ICDE 2017).

N-grams are sorted by hash and partitioned into fragments. A pair's overlap is computed per fragment
and then summed, and that total decides whether the pair matches. The preceding steps only reduce
work and never drop a true match:

1. Deduplicate documents with identical shingle sets.
2. Prune a set if too many n-grams in its prefix (in the global order) occur in no other prefix.
3. Pair the remaining sets only if they share a probe, i.e. one of their rarest n-grams.
4. Verify a candidate pair only if it passes the size, position and parity filters.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle becomes a
single shingle; empty, blank or null text has no shingles and matches nothing. Shingles are compared
as 64-bit hashes, so the collision probability for two 100,000-word texts is about 1 in 10^9.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    monotonically_increasing_id,
    struct,
)

from tillbook.llm.documents import (
    Store,
    identity,
    select_documents,
    join_document_rows,
    workspace,
)
from tillbook.llm.shingles import PARITY_WORDS, Shingling
from tillbook.llm.tasks import map_texts
from tillbook.operators.components import connected_components
from tillbook.operators.frames import alias_columns
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import staged

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD = 0.8

# Sets that share a probe are joined in tiles of roughly this many rows per side.
TILE_SIZE = 512


def find_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_SIZE,
    threshold: float = SIMILARITY_THRESHOLD,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id`, `kept` and `identity` per input row.

    `component_id` is the smallest `doc_id` in the connected component (nulls last), and `kept` flags that
    document. Duplicate rows get identical results, other columns only break ties, and empty input gives empty output.

    Each set is first compared with the leader of each of its probes, which connects a cluster of
    near-duplicates in linear time. A second pass compares the pairs still in different components.
    """
    with workspace(docs.sparkSession, "jaccard") as store:
        join = _SimilarityJoin(docs, words, threshold, tile, store)
        edges = store(join.linked(join.pairs_with_leaders()))
        labels = store(
            connected_components(edges.select("a", "b")).toDF("set_id", "component")
        )
        new_edges = store(join.linked(join.pairs_across(labels)))
        if not new_edges.isEmpty():
            labels = store(
                connected_components(edges.union(new_edges).select("a", "b")).toDF(
                    "set_id", "component"
                )
            )

        sets = join.sets.join(labels, "set_id", "left").withColumn(
            "component", coalesce("component", "set_id")
        )
        sets = store(sets.select("digest", "identity", "component"))
        representatives = sets.groupBy("component").agg(
            F.min("identity").alias("first")
        )
        by_digest = lookup(sets, representatives, "component", row_id="digest").select(
            "digest", "first"
        )
        members = lookup(join.members, by_digest, "digest", row_id="identity")
        representative = coalesce("first", "identity")
        output_columns = alias_columns(
            n_shingles="size",
            component_id=representative["doc_id"],
            kept=representative == col("identity"),
        )
        return staged(members.select("identity.doc_id", *output_columns, "identity"))


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_SIZE, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate cluster, with all columns unchanged."""
    return select_documents(
        find_near_duplicates(docs, words, threshold)
        .filter("kept")
        .select("identity")
        .distinct(),
        docs,
    )


def find_similar_pairs(
    docs: DataFrame,
    words: int = SHINGLE_SIZE,
    threshold: float = SIMILARITY_THRESHOLD,
    tile: int = TILE_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each document's set membership.

    A set is identified by its smallest `doc_id`. Pairs have `left_id`, `right_id`, `overlap` and `similarity`.
    Membership has `doc_id` and `representative_id`; a document with no words is its own representative.
    Pair count is quadratic in the size of a near-duplicate cluster, so prefer `find_near_duplicates` for deduplication.
    """
    with workspace(docs.sparkSession, "jaccard") as store:
        join = _SimilarityJoin(docs, words, threshold, tile, store)
        edges = store(
            join.linked(
                join.pairs_across(join.sets.selectExpr("set_id", "set_id as component"))
            )
        )
        for side in "ab":
            ids = join.sets.selectExpr(f"set_id as {side}", f"identity as {side}_id")
            edges = lookup(edges, ids, side, row_id="a, b")
        id_columns = alias_columns(
            left_id="least(a_id, b_id).doc_id", right_id="greatest(a_id, b_id).doc_id"
        )
        pairs = edges.select(*id_columns, "overlap", "similarity")
        members = lookup(
            join.members,
            join.sets.selectExpr("digest", "identity as first"),
            "digest",
            row_id="identity",
        )
        membership = members.selectExpr(
            "identity.doc_id", "coalesce(first, identity).doc_id as representative_id"
        )
        return staged(pairs), staged(membership)


class _SimilarityJoin:
    """The materialized tables of a similarity join, with methods to generate and verify candidate pairs (`a`, `b`)."""

    def __init__(
        self, docs: DataFrame, words: int, threshold: float, tile: int, store: Store
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )
        shingling = Shingling(words, Fraction(threshold).limit_denominator(10_000))
        self.part, self.whole = shingling.threshold.as_integer_ratio()
        self.tile, self.store = tile, store

        with workspace(docs.sparkSession, "heads") as temp_store:
            texts = docs.select(identity(docs), "text")
            summary_schema = "size long, digest binary, head array<long>, spare long"
            summaries = temp_store(
                map_texts(texts, "text", shingling.outline, summary_schema)
            )
            row_number = F.row_number().over(
                Window.partitionBy("digest").orderBy("identity")
            )
            deduplicated = (
                summaries.filter("size > 0")
                .withColumn("copy", row_number)
                .filter("copy = 1")
            )
            prefixes = temp_store(
                deduplicated.withColumn("set_id", monotonically_increasing_id())
            )
            self.members = store(summaries.select("identity", "size", "digest"))
            self.sets = store(self._screened(prefixes))

        candidates = join_document_rows(self.sets.filter("hopeful"), docs).select(
            "set_id", "size", "row.text"
        )
        self.cut = store(
            map_texts(
                candidates,
                "text",
                shingling.cut,
                "segments array<array<long>>, parity array<long>",
            )
        )
        self.probes = store(self._rarest_grams())

    def pairs_with_leaders(self) -> DataFrame:
        """Pair each set with the leader of each of its probes, i.e. the set where that probe has the lowest position."""
        leaders = self.probes.groupBy("gram").agg(
            F.min(struct("position", "set_id", "size")).alias("leader")
        )
        probes = self.probes.select(
            "gram", struct("position", "set_id", "size").alias("own")
        )
        pairs = lookup(probes, leaders, "gram", row_id="own", how="inner")
        candidates = pairs.filter(
            f"own.set_id != leader.set_id and {self._leaves_room('own', 'leader')}"
        )
        return _distinct_pairs(candidates, "own.set_id", "leader.set_id")

    def pairs_across(self, labels: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets have different `component` labels or are unlabelled.

        The left side of the join excludes each probe's largest component, so pairs within that component
        are never generated. Both sides are hashed into buckets, and each bucket pair is a join key.
        """
        labelled = self.probes.join(labels, "set_id", "left").withColumn(
            "component", coalesce("component", "set_id")
        )
        component_counts = labelled.groupBy("gram", "component").count()
        probe_stats = component_counts.groupBy("gram").agg(
            *alias_columns(
                largest="max(struct(count, component)).component",
                seeker_chunks=f"int(ceil((sum(count) - max(count)) / {self.tile}))",
                chunks=f"int(ceil(sum(count) / {self.tile}))",
            )
        )
        shared_probes = lookup(
            labelled,
            probe_stats.filter("seeker_chunks > 0"),
            "gram",
            "set_id",
            "inner",
            keys_like=self.probes,
        )
        shared_probes = self.store(
            shared_probes.join(self.cut.select("set_id", "parity"), "set_id")
        )
        left_probes = shared_probes.filter("component != largest").selectExpr(
            "*",
            "int(pmod(xxhash64(set_id), seeker_chunks)) as down",
            "explode(sequence(0, chunks - 1)) as across",
        )
        right_probes = shared_probes.selectExpr(
            "*",
            "explode(sequence(0, seeker_chunks - 1)) as down",
            "int(pmod(xxhash64(set_id), chunks)) as across",
        )
        hamming_distance = " + ".join(
            f"bit_count(l.parity[{i}] ^ r.parity[{i}])" for i in range(PARITY_WORDS)
        )
        candidates = (
            left_probes.alias("l")
            .join(right_probes.alias("r"), ["gram", "down", "across"])
            .filter(
                "l.component != r.component and (r.component = r.largest or l.set_id < r.set_id)"
            )
            .filter(self._leaves_room("l", "r"))
            .filter(
                self._suffices(
                    f"((l.size + r.size - ({hamming_distance})) div 2)",
                    "l.size + r.size",
                )
            )
        )
        return _distinct_pairs(candidates, "l.set_id", "r.set_id")

    def linked(self, pairs: DataFrame) -> DataFrame:
        """Sum per-fragment overlaps and return the pairs that meet the threshold, with `overlap` and `similarity`."""
        segments = self.cut.selectExpr(
            "set_id", "size", "posexplode(segments) as (fragment, grams)"
        )
        segments = segments.filter("size(grams) > 0")
        pairs = self.store(pairs)
        left_segments = segments.select(
            *alias_columns(a="set_id", a_size="size", a_grams="grams"), "fragment"
        )
        right_segments = segments.select(
            *alias_columns(
                segment="struct(set_id as b, fragment)", b_size="size", b_grams="grams"
            )
        )
        pairs_with_left = lookup(
            pairs, left_segments, "a", row_id="b", how="inner"
        ).withColumn("segment", struct("b", "fragment"))
        segment_pairs = lookup(
            pairs_with_left, right_segments, "segment", row_id="a", how="inner"
        )
        overlaps = segment_pairs.groupBy("a", "b").agg(
            *alias_columns(
                overlap="sum(size(array_intersect(a_grams, b_grams)))",
                sizes="max(a_size + b_size)",
            )
        )
        matches = overlaps.filter(self._suffices("overlap", "sizes"))
        return matches.selectExpr(
            "a", "b", "overlap", "overlap / (sizes - overlap) as similarity"
        )

    @staticmethod
    def _screened(prefixes: DataFrame) -> DataFrame:
        """Flag a set as a candidate (`hopeful`) if at most `spare` of its prefix n-grams occur in no other prefix."""
        ngrams = prefixes.select("set_id", explode("head").alias("gram"))
        frequencies = ngrams.groupBy("gram").agg(
            *alias_columns(set_id="min(set_id)", holders="count(*)")
        )
        unique_counts = (
            frequencies.filter("holders = 1")
            .groupBy("set_id")
            .agg(*alias_columns(alone="count(*)"))
        )
        sets = prefixes.drop("head").join(unique_counts, "set_id", "left")
        return sets.selectExpr(
            "set_id",
            "identity",
            "digest",
            "size",
            "coalesce(alone, 0) <= spare as hopeful",
        )

    def _rarest_grams(self) -> DataFrame:
        """Select each candidate set's rarest n-grams, one more than a match may lack, and drop the unshared ones."""
        ngrams = self.cut.selectExpr(
            "set_id", "size", "explode(flatten(segments)) as gram"
        )
        with_counts = lookup(
            ngrams, ngrams.groupBy("gram").count(), "gram", row_id="set_id", how="inner"
        )
        position = (
            F.row_number().over(Window.partitionBy("set_id").orderBy("count", "gram"))
            - 1
        )
        probes = with_counts.withColumn("position", position).filter(
            f"count > 1 and {self.whole} * (size - position) >= {self.part} * size"
        )
        return probes.select("gram", "set_id", "size", "position")

    def _leaves_room(self, left: str, right: str) -> str:
        """Build the positional filter: whether two sets can match if the joined probe is their rarest common n-gram."""
        max_overlap = (
            f"least({left}.size - {left}.position, {right}.size - {right}.position)"
        )
        return self._suffices(max_overlap, f"{left}.size + {right}.size")

    def _suffices(self, overlap: str, total_size: str) -> str:
        """Build an integer-only SQL predicate for whether `overlap` meets the threshold given the sets' `total_size`."""
        return f"{self.whole + self.part} * {overlap} >= {self.part} * ({total_size})"


def _distinct_pairs(df: DataFrame, left_id: str, right_id: str) -> DataFrame:
    return df.select(
        *alias_columns(
            a=f"least({left_id}, {right_id})", b=f"greatest({left_id}, {right_id})"
        )
    ).distinct()
