"""Main text extraction from web pages using wrapper induction.

The first pass parses each page into a tree, merges each host's trees into a skeleton, and
aggregates per-slot statistics to produce the host's wrapper. The second pass aligns each page with
its wrapper, treating constant nodes as template and variable slots as content.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from starload.llm.corpus import deduplicate_by_key
from starload.llm.html.content import ContentRules, extract_page_text
from starload.llm.html.dom import parse_page
from starload.llm.html.wrappers import Slot, WrapperRetention, match_trees
from starload.operators.lookup import lookup_join
from starload.runtime import materialize_as_table, materialize_side_table
from starload.sources.inputs import read_input

_HOST_PATTERN = r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#]*)"


def induce_wrappers(
    pages: DataFrame,
    fan_in: int = 256,
    retention: WrapperRetention = WrapperRetention(),
) -> DataFrame:
    """Learn one ``wrapper`` per ``host`` from all pages (``page_id``, ``url``, ``html``).

    Large hosts are distributed across tasks in groups of about ``fan_in`` pages. Retention
    thresholds apply to host-wide totals, so a small site section keeps its own slots.
    Pages with identical text are deduplicated, and pages without a host are ignored.
    """
    if fan_in < 2:
        raise ValueError("merging needs groups of at least two")
    pages_with_host = _with_hosts(pages).filter("host IS NOT NULL")
    trees = pages_with_host.select(
        "host", arrow_udf(_serialize_page_trees, "string")("html").alias("tree")
    )
    trees = materialize_as_table(trees.distinct())
    skeletons = _build_host_outlines(
        _drop_rare_slots(trees, retention), fan_in, retention
    )
    return _with_slot_counts(skeletons, trees, retention)


def _drop_rare_slots(trees: DataFrame, retention: WrapperRetention) -> DataFrame:
    """Return each tree as a ``wrapper``, pruning slots whose label path is rare within the host.

    These slots can never meet the retention threshold and would grow the skeleton with every page.
    """

    def extract_paths(serialized_trees: pa.Array) -> pa.Array:
        paths = [
            list(dict(Slot.from_json(tree).paths()))
            for tree in serialized_trees.to_pylist()
        ]
        return pa.array(paths, pa.list_(pa.int64()))

    def prune_trees(serialized_trees: pa.Array, strays: pa.Array) -> pa.Array:
        return pa.array(
            map(_prune_tree, serialized_trees.to_pylist(), strays.to_pylist()),
            pa.string(),
        )

    trees = trees.withColumn("page", xxhash64("host", "tree"))
    path = explode(arrow_udf(extract_paths, "array<long>")("tree"))
    paths = materialize_as_table(trees.select("host", "page", path.alias("path")))
    rare_paths = (
        paths.groupBy("host", "path")
        .count()
        .filter(col("count") < retention.slot_pages)
    )
    paths_to_drop = lookup_join(
        paths, materialize_side_table(rare_paths), ["host", "path"], "left_semi"
    )
    paths_to_drop = paths_to_drop.groupBy("page").agg(
        collect_list("path").alias("paths")
    )
    joined = lookup_join(trees, materialize_side_table(paths_to_drop), ["page"], "left")
    wrapper = arrow_udf(prune_trees, "string")("tree", "paths").alias("wrapper")
    return materialize_as_table(joined.select("host", wrapper))


def _build_host_outlines(
    wrappers: DataFrame, fan_in: int, retention: WrapperRetention
) -> DataFrame:
    """Tree-reduce wrappers in groups until each host has a single skeleton.

    All slots are preserved. Retained texts are used only to align siblings with the same label.
    """

    def merge_groups(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_merge_wrappers(group.as_py(), retention) for group in groups], pa.string()
        )

    merge_udf = arrow_udf(merge_groups, "string")
    while True:
        group_counts = wrappers.groupBy("host").agg(
            ceil(count("*") / fan_in).alias("groups")
        )
        large_hosts = materialize_as_table(group_counts.filter("groups > 1"))
        salt = pmod(xxhash64("wrapper"), "groups")
        merged = (
            lookup_join(wrappers, large_hosts, ["host"], "left")
            .groupBy("host", salt)
            .agg(sort_array(collect_list("wrapper")).alias("parts"))
            .select("host", merge_udf("parts").alias("wrapper"))
        )
        wrappers = materialize_as_table(merged)
        if large_hosts.isEmpty():
            return wrappers


def _with_slot_counts(
    skeletons: DataFrame, trees: DataFrame, retention: WrapperRetention
) -> DataFrame:
    """Align each tree with its host's skeleton and aggregate the rows into slot and text counts."""

    def populate_wrappers(serialized_skeletons: pa.Array, totals: pa.Array) -> pa.Array:
        hosts = zip(serialized_skeletons.to_pylist(), totals)
        return pa.array(
            [
                _populate_wrapper(skeleton, rows.as_py(), retention)
                for skeleton, rows in hosts
            ],
            pa.string(),
        )

    schema = "host string, slot long, chars long, link_chars long, texts array<string>"
    aligned_slots = materialize_as_table(
        lookup_join(trees, skeletons, ["host"]).mapInArrow(_align_trees, schema)
    )
    page_count = count("*").alias("pages")
    char_sums = (F.sum(name).alias(name) for name in ("chars", "link_chars"))
    slot_stats = materialize_side_table(
        aligned_slots.groupBy("host", "slot").agg(page_count, *char_sums)
    )
    texts = aligned_slots.select("host", "slot", explode("texts").alias("text"))
    frequent_texts = lookup_join(
        texts.groupBy("host", "slot", "text").agg(page_count),
        slot_stats.select(
            "host", "slot", (col("pages") * retention.text_share).alias("rare")
        ),
        ["host", "slot"],
        "left_semi",
        where=expr("pages > rare"),
    )
    totals_struct = struct("slot", "text", "pages", "chars", "link_chars")
    totals = slot_stats.unionByName(frequent_texts, allowMissingColumns=True).groupBy(
        "host"
    )
    totals = totals.agg(sort_array(collect_list(totals_struct)).alias("totals"))
    wrapper = arrow_udf(populate_wrappers, "string")("wrapper", "totals").alias(
        "wrapper"
    )
    return materialize_as_table(skeletons.join(totals, "host").select("host", wrapper))


def extract_main_text(
    pages: DataFrame, wrappers: DataFrame, rules: ContentRules = ContentRules()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one line per block) for each page.

    Wrappers may be learned from other pages of the same hosts. If the host has no wrapper or
    ``url`` is null, extraction relies on markup alone. Null or empty ``html`` yields empty text,
    and pages are never truncated by length or depth. Ties between equally weighted regions go to
    the first. Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    joined = lookup_join(
        _with_hosts(pages), wrappers.select("host", "wrapper"), ["host"], "left"
    )
    return joined.mapInArrow(
        partial(_extract_text_batches, rules), "page_id long, url string, text string"
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    unique_pages = deduplicate_by_key(pages, "page_id", "html", "url")
    return unique_pages.fillna({"html": ""}).withColumn("host", host)


def _parse_slot_tree(html: pa.StringScalar) -> Slot:
    return Slot.of_page(parse_page(html.as_py()))


def _serialize_page_trees(pages: pa.Array) -> pa.Array:
    return pa.array([_parse_slot_tree(html).to_json() for html in pages], pa.string())


def _prune_tree(tree: str, strays: list[int] | None) -> str:
    if not strays:
        return tree
    root = Slot.from_json(tree)
    rare_paths = set(strays)
    ids_to_drop = {id(slot) for path, slot in root.paths() if path in rare_paths}
    for slot in root.walk():
        slot.children = [
            child for child in slot.children if id(child) not in ids_to_drop
        ]
    return root.to_json()


def _merge_wrappers(serialized_wrappers: list[str], retention: WrapperRetention) -> str:
    wrappers = map(Slot.from_json, serialized_wrappers)
    merged = next(wrappers)
    for wrapper in wrappers:
        merged.absorb(wrapper)
    merged.forget_varying_texts(retention)
    return merged.to_json()


def _align_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    int_fields = [(name, pa.int64()) for name in ("slot", "chars", "link_chars")]
    row_type = pa.struct(
        [("host", pa.string()), *int_fields, ("texts", pa.list_(pa.string()))]
    )
    for batch in batches:
        encoded = batch["wrapper"].dictionary_encode()
        skeletons = [
            Slot.from_json(skeleton) for skeleton in encoded.dictionary.to_pylist()
        ]
        slot_indices = {
            id(slot): i
            for skeleton in skeletons
            for i, slot in enumerate(skeleton.walk())
        }
        rows = []
        for host, tree, index in zip(
            batch["host"].to_pylist(), batch["tree"], encoded.indices
        ):
            page, skeleton = Slot.from_json(tree.as_py()), skeletons[index.as_py()]
            rows += [
                (
                    host,
                    slot_indices[id(skeleton_slot)],
                    slot.chars,
                    slot.link_chars,
                    list(slot.texts),
                )
                for slot, skeleton_slot in page.partners(
                    skeleton, match_trees(page, skeleton)
                )
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _populate_wrapper(
    skeleton: str, totals: list[dict], retention: WrapperRetention
) -> str:
    wrapper = Slot.from_json(skeleton)
    slots = list(wrapper.walk())
    for slot in slots:
        slot.pages, slot.texts = 0, Counter()
    for row in totals:
        slot = slots[row["slot"]]
        if row["text"] is None:
            slot.pages, slot.chars = row["pages"], row["chars"]
            slot.link_chars = row["link_chars"]
        else:
            slot.texts[row["text"]] = row["pages"]
    wrapper.forget_the_rare(retention)
    return wrapper.to_json()


def _extract_text_batches(
    rules: ContentRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["wrapper"].dictionary_encode()
        wrappers = dict(enumerate(map(Slot.from_json, encoded.dictionary.to_pylist())))
        texts = [
            extract_page_text(_parse_slot_tree(html), wrappers.get(index), rules)
            for html, index in zip(batch["html"], encoded.indices.to_pylist())
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each host's template from its pages and return each page's article text."""
    pages = read_input(spark, data_dir, "pages")
    texts = extract_main_text(pages, induce_wrappers(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))
