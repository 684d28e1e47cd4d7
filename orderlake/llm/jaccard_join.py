"""An exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Identical sets are deduplicated, and ``scan_sets`` prunes sets with too little overlap with the rest of the corpus.
2. Prefix filtering: each remaining set sorts its shingles by ascending frequency. Similar sets share a prefix shingle,
   so each set is assigned to the *neighbourhood* (candidate group) of every shingle in its prefix. Boilerplate sorts
   last and generates no candidates. Positional filtering then drops a set from a neighbourhood if too few shingles
   remain to match a set of any size there, as happens with pages generated from the same template.
3. Each neighbourhood is partitioned into bounded-size blocks, and DivideSkip searches the inverted lists of each block.
4. In neighbourhoods with multiple blocks, every set outside the largest component is queried against all blocks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from orderlake.llm import arrays
from orderlake.llm.divide_skip import NEVER, InvertedLists
from orderlake.llm.documents import (
    KEY,
    wrap_rows_with_key,
    doc_id,
    join_by_key,
    key_columns,
    text_or_empty,
    scratch_space,
)
from orderlake.llm.shingles import Similarity, postings, scan_sets
from orderlake.operators.components import connected_components
from orderlake.operators.salted_join import salted_join
from orderlake.storage.scratch import Scratch, materialize

# Target load per block, measured as its shingle count plus a fixed overhead per set.
BLOCK_LOAD, _LOAD_PER_SET = 2**17, 256
# Approximate number of sets replicated to every block of a neighbourhood to connect near-duplicates across blocks.
_PIVOTS = 8
# Geometric width of a size class. It affects how many candidates are pruned before the search, never which sets match.
_CLASS_RATIO = 1.05


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), block_load: int = BLOCK_LOAD
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, or null if all its ids are null. Full texts
    are compared, and the similarity threshold is inclusive. A text that is null or has no words forms a singleton
    component. Each row is a separate document, even if its id is null or duplicated. Empty input returns no rows,
    and other columns are ignored.
    """
    return _assign_components(docs, similarity, block_load).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_load: int = BLOCK_LOAD
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated, but texts without words are always kept.
    """
    key_counts = (
        _assign_components(docs, similarity, block_load)
        .filter("n_shingles > 0")
        .groupBy(*KEY, "is_first")
        .count()
    )
    flagged = join_by_key(
        wrap_rows_with_key(docs),
        materialize(key_counts.filter("not is_first or count > 1")),
        "left",
    )
    deduplicated = (
        flagged.filter("is_first")
        .groupBy(*KEY)
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    retained = (
        flagged.filter("is_first is null")
        .select("row")
        .unionAll(deduplicated.select("row"))
    )
    return retained.select(inline(array("row")))


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), block_load: int = BLOCK_LOAD
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct sets as ``first_id, second_id, jaccard``, and each row's ``doc_id, class_id``.

    Rows with identical sets form an equivalence class identified by their smallest id, and pairs reference class ids.
    Unlike the group output, the pair count is quadratic in the size of a near-duplicate cluster. Edge cases are
    handled as in ``near_duplicate_groups``.
    """
    with scratch_space(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, similarity, block_load, scratch)
        edges = join.all_links()
        classes = scratch.materialize(
            join.rows.groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
        )
        for side, other_side in (("a", "b"), ("b", "a")):
            edges = salted_join(
                scratch.materialize(edges),
                classes.toDF(side, f"{side}_id"),
                side,
                spread_by=other_side,
            )
        id_cols = least("a_id", "b_id").alias("first_id"), greatest(
            "a_id", "b_id"
        ).alias("second_id")
        pairs = edges.select(*id_cols, "jaccard")
        class_id = (
            when(col("n_shingles") > 0, col("class_id"))
            .otherwise(col("doc_id"))
            .alias("class_id")
        )
        members = salted_join(join.rows, classes, "set_id", spread_by="doc_key").select(
            "doc_id", class_id
        )
        return materialize(pairs), materialize(members)


def _assign_components(
    docs: DataFrame, similarity: Similarity, block_load: int
) -> DataFrame:
    with scratch_space(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, similarity, block_load, scratch)
        rows = join.rows.filter("n_shingles > 0").withColumn("label", col("set_id"))
        for components in join.merges():
            rows = scratch.materialize(
                _relabel_components(rows, components, spread_by="doc_key")
            )
        groups = rows.groupBy("label").agg(
            F.min("doc_id").alias("component_id"), F.min(struct(*KEY)).alias("first")
        )
        clustered = salted_join(rows, groups, "label", spread_by="doc_key")
        singleton_cols = {"component_id": col("doc_id"), "first": struct(*KEY)}
        singletons = join.rows.filter("n_shingles = 0").withColumns(singleton_cols)
        return materialize(
            clustered.drop("label")
            .unionByName(singletons)
            .select(
                "doc_id",
                *KEY,
                "n_shingles",
                "component_id",
                (struct(*KEY) == col("first")).alias("is_first"),
            )
        )


class _SimilarityJoin:
    """Materialized stages of a similarity join. A set's ``label`` identifies its currently known component."""

    def __init__(
        self, docs: DataFrame, similarity: Similarity, block_load: int, scratch: Scratch
    ):
        arrays.ensure_importable_on_workers(docs.sparkSession)
        self._similarity = similarity
        self._block_load = block_load
        self._scratch = scratch
        texts = docs.select(doc_id(), *key_columns(), text_or_empty())
        self.rows, candidates = scan_sets(texts, similarity, scratch)
        candidate_texts = join_by_key(texts, candidates, "left_semi").dropDuplicates(
            KEY
        )
        shingles = scratch.materialize(postings(candidate_texts, similarity))
        self.members = self._in_blocks(
            scratch.materialize(self._neighbourhoods(shingles))
        )

    def merges(self) -> list[DataFrame]:
        """Return ``node, component`` mappings that, applied in order, resolve a set id to its component label."""
        components = connected_components(self._search_within_blocks(every_link=False))
        multi_block = self.members.filter("blocks > 1")
        if multi_block.isEmpty():
            return [components]
        labelled = self._scratch.materialize(
            _relabel_components(multi_block, components, spread_by="neighbourhood")
        )
        main_labels = (
            labelled.groupBy("neighbourhood", "label")
            .count()
            .groupBy("neighbourhood")
            .agg(F.max(struct("count", "label"))["label"].alias("main_label"))
        )
        queries = salted_join(
            labelled, main_labels, "neighbourhood", spread_by="set_id"
        ).filter("label != main_label")
        edges = self._scratch.materialize(
            self._search_across_blocks(queries, labelled, every_link=False)
        )
        return (
            [components]
            if edges.isEmpty()
            else [components, connected_components(edges)]
        )

    def all_links(self) -> DataFrame:
        multi_block = self.members.filter("blocks > 1")
        cross_block_edges = self._search_across_blocks(
            multi_block, multi_block, every_link=True
        )
        return (
            self._search_within_blocks(every_link=True)
            .unionByName(cross_block_edges)
            .distinct()
        )

    def _neighbourhoods(self, shingles: DataFrame) -> DataFrame:
        """Assign each set to the neighbourhoods of its prefix shingles.

        A shingle's neighbourhood is keyed by the smallest set id containing it, so near-duplicates need only a few.
        """
        counts = shingles.groupBy("shingle").agg(
            count("*").alias("sets"), F.min("set_id").alias("neighbourhood")
        )
        shared = self._scratch.materialize(counts.filter("sets > 1"))
        by_frequency = sort_array(
            collect_list(struct("sets", "neighbourhood", "shingle"))
        ).alias("shared")
        ranked = salted_join(
            shingles, shared, "shingle", "inner", spread_by="set_id"
        ).repartition("set_id")
        sets = ranked.groupBy("set_id", "size").agg(by_frequency)
        # Shingles unique to a set sort first. They count towards the prefix length but need not be shuffled.
        min_overlap = expr(f"(size * {self._similarity.percent} + 99) div 100")
        prefix = F.slice(
            "shared.neighbourhood",
            1,
            greatest(F.size("shared") - min_overlap + 1, lit(0)),
        )
        members = sets.select(
            "set_id",
            "size",
            col("shared.shingle").alias("shingles"),
            F.size("shared").alias("n_shared"),
            prefix.alias("prefix"),
        ).withColumn("neighbourhood", explode(array_distinct("prefix")))
        # Positional filter: the position of the first shared shingle bounds the overlap, and so the size of a match.
        max_overlap = (
            col("n_shared") - array_position("prefix", col("neighbourhood")) + 1
        )
        percent = lit(self._similarity.percent)
        max_match_size = call_function(
            "div", max_overlap * (100 + percent), percent
        ) - col("size")
        return members.withColumn("largest_partner", max_match_size).drop("prefix")

    def _size_classes(self, members: DataFrame) -> DataFrame:
        """Aggregate size bounds by class. Classes widen geometrically, so a neighbourhood has at most a few hundred."""
        size_class = floor(log(_CLASS_RATIO, "largest_partner"))
        classes = members.groupBy("neighbourhood", size_class).agg(
            struct(
                F.min("size").alias("size"),
                F.max("largest_partner").alias("largest_partner"),
                count("*").alias("sets"),
            ).alias("best")
        )
        return self._scratch.materialize(
            classes.groupBy("neighbourhood").agg(collect_list("best").alias("classes"))
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Keep members that may have a match in their neighbourhood, and add the number of ``blocks`` they need."""
        may_match = exists("classes", _may_contain_match)
        with_classes = salted_join(
            members, self._size_classes(members), "neighbourhood", spread_by="set_id"
        )
        stats = self._scratch.materialize(
            with_classes.filter(may_match)
            .groupBy("neighbourhood")
            .agg(
                count("*").alias("sets"),
                self._blocks_needed().alias("blocks"),
                first("classes").alias("classes"),
                F.max(struct(col("n_shared") / col("size"), "set_id"))["set_id"].alias(
                    "most_typical"
                ),
            )
            .filter("sets > 1")
        )
        is_pivot = (col("set_id") == col("most_typical")) | (
            pmod(xxhash64("set_id"), col("sets")) < _PIVOTS
        )
        candidates = salted_join(
            members, stats, "neighbourhood", "inner", spread_by="set_id"
        ).filter(may_match)
        return self._scratch.materialize(
            candidates.select(
                "neighbourhood",
                "set_id",
                "size",
                "shingles",
                "n_shared",
                "blocks",
                is_pivot.alias("is_pivot"),
                col("set_id").alias("label"),
            )
        )

    def _blocks_needed(self) -> Column:
        load = least(col("n_shared") + _LOAD_PER_SET, lit(self._block_load // 4))
        return ceil(F.sum(load) / self._block_load)

    def _search_within_blocks(self, every_link: bool) -> DataFrame:
        blocks = when(col("is_pivot"), _all_buckets("blocks")).otherwise(
            array(_assigned_bucket("blocks"))
        )
        assigned = self.members.withColumn("block", explode(blocks))
        role_cols = {
            "query_block": lit(0),
            "is_indexed": lit(True),
            "is_query": lit(True),
        }
        return self._search(assigned.withColumns(role_cols), every_link)

    def _search_across_blocks(
        self, queries: DataFrame, members: DataFrame, every_link: bool
    ) -> DataFrame:
        """Search each query block against every indexed block in the same neighbourhood."""
        queries = self._scratch.materialize(queries.select(*members.columns))
        query_blocks = self._blocks_needed().alias("query_blocks")
        counts = self._scratch.materialize(
            queries.groupBy("neighbourhood").agg(query_blocks)
        )

        def replicate(
            sets: DataFrame, bucket_col: str, fanout_col: str, is_query: bool
        ) -> DataFrame:
            with_counts = salted_join(
                sets, counts, "neighbourhood", "inner", spread_by="set_id"
            )
            role_cols = {
                bucket_col: _assigned_bucket(f"{bucket_col}s"),
                "is_query": lit(is_query),
                "is_indexed": lit(not is_query),
            }
            return with_counts.withColumns(role_cols).withColumn(
                fanout_col, explode(_all_buckets(f"{fanout_col}s"))
            )

        combined = replicate(queries, "query_block", "block", True).unionByName(
            replicate(members, "block", "query_block", False)
        )
        return self._search(combined, every_link)

    def _search(self, sets: DataFrame, every_link: bool) -> DataFrame:
        group_keys = ["neighbourhood", "block", "query_block"]
        inputs = sets.select(
            *group_keys, "set_id", "label", "size", "shingles", "is_indexed", "is_query"
        )
        search = partial(_links_in_block, self._similarity, every_link)
        return inputs.groupBy(*group_keys).applyInArrow(
            lambda block: search(block), "a long, b long, jaccard double"
        )


def _links_in_block(
    similarity: Similarity, every_link: bool, block: pa.Table
) -> pa.Table:
    """Return similarity edges between labels. Unless ``every_link`` is set, skip sets already in a query's component."""
    shingles = block["shingles"].combine_chunks()
    n_shared = shingles.value_lengths().to_numpy()
    sizes = block["size"].to_numpy()
    is_indexed = block["is_indexed"].to_numpy()
    # Sort by descending fraction of shared shingles so the search reaches the most representative sets first.
    order = np.lexsort([block["set_id"].to_numpy(), -n_shared / sizes, ~is_indexed])
    sets = np.split(shingles.flatten().to_numpy(), np.cumsum(n_shared)[:-1])
    sets, n_shared, sizes = [sets[row] for row in order], n_shared[order], sizes[order]
    labels = block["label"].to_numpy()[order]
    n_indexed = int(is_indexed.sum())

    edges = []
    inverted_index = InvertedLists(sets[:n_indexed]) if n_indexed else None
    for query in (
        np.flatnonzero(block["is_query"].to_numpy()[order]) if inverted_index else ()
    ):
        min_overlap = similarity.needed_overlap(sizes[:n_indexed], sizes[query])
        min_overlap[min_overlap > np.minimum(n_shared[:n_indexed], n_shared[query])] = (
            NEVER
        )
        min_overlap[labels[:n_indexed] == labels[query]] = NEVER
        min_overlap[query:] = NEVER
        for other, overlap in inverted_index.search(sets[query], min_overlap):
            low, high = sorted([labels[query], labels[other]])
            edges.append(
                {
                    "a": low,
                    "b": high,
                    "jaccard": overlap / (sizes[query] + sizes[other] - overlap),
                }
            )
            if not every_link:
                labels[labels == high] = low
                min_overlap[labels[:n_indexed] == low] = NEVER
    return pa.Table.from_pylist(
        edges, pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})
    )


def _may_contain_match(size_class: Column) -> Column:
    size = col("size")
    max_match_size = col("largest_partner")
    is_self_match = (size_class["sets"] == 1) & (
        size_class["largest_partner"] == max_match_size
    )
    return (
        (size_class["size"] <= max_match_size)
        & (size <= size_class["largest_partner"])
        & ~is_self_match
    )


def _relabel_components(
    df: DataFrame, components: DataFrame, spread_by: str
) -> DataFrame:
    joined = salted_join(
        df, components.toDF("label", "component"), "label", spread_by=spread_by
    )
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def _assigned_bucket(count_col: str) -> Column:
    return pmod("set_id", col(count_col))


def _all_buckets(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)
