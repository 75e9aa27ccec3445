"""Extract the main text of web pages by diffing each page against its nearest URLs.

Pages on the same host that are close in path order share a template. A page's lines are aligned
with those of its two nearest neighbours by longest common subsequence, and lines shared with both
are removed. This step does not rely on markup.

Diffing alone has two failure modes: it keeps ads and comments, which vary between pages, and it
removes sentences that two articles happen to share. Explicit markup therefore overrides the diff:
marked boilerplate is dropped, and prose inside an ``<article>`` is kept.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.adjacency import add_lag_lead_columns
from lexitally.llm.rows import text_or_empty
from lexitally.llm.tables import read_table
from lexitally.llm.tasks.markup import FURNITURE, PROSE, UNMARKED, parse_page
from lexitally.llm.tasks.templates import template_lines
from lexitally.operators.joins import join_lookup
from lexitally.sources.sizes import shuffle_partitions_for
from lexitally.sources.workspace import materialize

# Look two pages in each direction so that a host's first and last pages also have two neighbours.
_NEIGHBOUR_OFFSETS = (-1, 1, -2, 2)
_URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)([^#]*)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_template_lines) for every input row, including duplicates.

    ``pages`` must have (page_id, url, html). Other columns are ignored. ``text`` has one line per
    article block, with character references decoded and whitespace collapsed. Null HTML is treated
    as empty, and malformed HTML is parsed on a best-effort basis. Pages with no URL, or with no
    other page on their host, are filtered by markup only.

    Duplicates of a page count as a single page when selecting neighbours. Pages are parsed twice so
    that only their line hashes need to be sorted and materialized.
    """
    host, path, query = (
        F.regexp_extract(text_or_empty("url"), _URL_PATTERN, part) for part in (1, 2, 3)
    )
    host = F.lower(host)
    sort_key = F.concat_ws("\t", host, path, query, "page_id").alias("key")
    outline = F.struct(
        host.alias("host"),
        path.alias("path"),
        F.xxhash64("page.title").alias("title"),
        F.transform("page.lines", lambda line: F.xxhash64(line)).alias("lines"),
    ).alias("outline")
    parsed = (
        pages.select(
            "page_id", "url", sort_key, _parse_html(text_or_empty("html")).alias("page")
        )
        .select("page_id", "url", "key", "page.lines", "page.roles", outline)
        .withColumn("version", F.xxhash64("outline", "roles"))
    )
    versions = parsed.groupBy("version").agg(
        F.min("key").alias("key"),
        F.first("outline").alias("outline"),
        F.first("roles").alias("roles"),
        F.count("*").alias("n_rows"),
    )
    masks = _compute_template_masks(
        materialize(versions), shuffle_partitions_for(pages)
    )
    with_masks = join_lookup(parsed, masks, "version", "left", rows_per_key="n_rows")
    template_mask = F.coalesce("shared", F.array_repeat(F.lit(False), F.size("roles")))

    def is_main_text(_: Column, position: Column) -> Column:
        role = F.get("roles", position)
        return (role == PROSE) | ((role == UNMARKED) & ~F.get("shared", position))

    return with_masks.withColumn("shared", template_mask).select(
        "page_id",
        "url",
        F.array_join(F.filter("lines", is_main_text), "\n").alias("text"),
        F.size(F.array_remove("shared", False)).cast("long").alias("n_template_lines"),
    )


def _compute_template_masks(versions: DataFrame, n_slices: int) -> DataFrame:
    """Return materialized (version, n_rows, shared) for page versions that have template lines.

    Neighbours are looked up only for the first version in each duplicate group. The other versions
    may differ from it in some lines, so each is aligned with those neighbours separately.
    """
    duplicates = materialize(_find_duplicate_versions(versions))
    duplicate_counts = duplicates.groupBy(F.col("first").alias("version")).agg(
        F.count("*").alias("n_copies")
    )
    canonical = join_lookup(versions, duplicates.select("version"), "version", "anti")
    with_counts = join_lookup(canonical, duplicate_counts, "version", "left")
    lead_specs = {
        f"nearby_{n}": ("outline", offset)
        for n, offset in enumerate(_NEIGHBOUR_OFFSETS)
    }
    canonical_masks = materialize(
        add_lag_lead_columns(
            with_counts, canonical.select("key"), lead_specs, n_slices, ties=["version"]
        ).select(
            "version",
            "n_rows",
            _shared_line_mask(F.array(*lead_specs)).alias("shared"),
            "n_copies",
            F.when(F.isnotnull("n_copies"), F.array(*lead_specs)).alias("nearby"),
        )
    )
    neighbours = canonical_masks.filter(F.isnotnull("n_copies")).select(
        F.col("version").alias("first"), "n_copies", "nearby"
    )
    duplicate_versions = join_lookup(versions, duplicates, "version")
    duplicate_versions = join_lookup(
        duplicate_versions, neighbours, "first", rows_per_key="n_copies"
    )
    masks = duplicate_versions.select(
        "version", "n_rows", _shared_line_mask(F.col("nearby")).alias("shared")
    )
    masks = masks.unionByName(canonical_masks.select(*masks.columns))
    return materialize(masks.filter(F.array_contains("shared", True)))


def _find_duplicate_versions(versions: DataFrame) -> DataFrame:
    """Return (version, first) for each version that duplicates an earlier one.

    Duplicates share a host, path and title. Groups are merged when their first versions have the
    same host and the same lines, ignoring marked boilerplate.
    """
    content = F.filter(
        "outline.lines", lambda _, position: F.get("roles", position) != FURNITURE
    )
    pages = versions.select(
        "key",
        "version",
        F.xxhash64("outline.host", "outline.path", "outline.title").alias("address"),
        F.xxhash64("outline.host", content).alias("content"),
    )
    address_groups = pages.groupBy("address").agg(
        F.min(F.struct("key", "version", "content")).alias("page"),
        F.count("*").alias("size"),
    )
    address_groups = materialize(address_groups.select("address", "size", "page.*"))
    content_groups = address_groups.groupBy("content").agg(
        F.min(F.struct("key", "version"))["version"].alias("first"),
        F.sum("size").alias("total"),
    )
    duplicate_groups = join_lookup(
        address_groups,
        content_groups.filter("total > 1"),
        "content",
        rows_per_key="total",
    )
    lookup = duplicate_groups.select("address", "size", "first")
    matched = join_lookup(
        pages.select("version", "address"), lookup, "address", rows_per_key="size"
    )
    return matched.filter(F.col("version") != F.col("first")).select("version", "first")


def _parse_html(html: Column) -> Column:
    page_type = pa.struct(
        {
            "title": pa.string(),
            "lines": pa.list_(pa.string()),
            "roles": pa.list_(pa.int8()),
        }
    )

    @F.arrow_udf("title string, lines array<string>, roles array<tinyint>")
    def parse_pages(sources: pa.Array) -> pa.Array:
        return pa.array([parse_page(source.as_py()) for source in sources], page_type)

    return parse_pages(F.make_valid_utf8(html))


def _shared_line_mask(neighbours: Column) -> Column:
    @F.arrow_udf("array<boolean>")
    def diff_pages(
        outlines: pa.Array, roles: pa.Array, neighbour_outlines: pa.Array
    ) -> pa.Array:
        masks = map(
            template_lines,
            outlines.to_pylist(),
            roles.to_pylist(),
            neighbour_outlines.to_pylist(),
        )
        return pa.array(masks, pa.list_(pa.bool_()))

    return diff_pages("outline", "roles", neighbours)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its character count and the number of template lines."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_lines")
