"""Infer each host's wrapper from all its pages, then use it to extract each page's text. Pages are not shuffled by host.

A wrapper that is too large to join to every page is stored as one row per term, and each page joins only the rows it needs.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brinkwatch.llm.frames import (
    chunk_by_size,
    slice_batches,
    unique_column_name,
    with_arrow_columns,
)
from brinkwatch.llm.pages import wrappers
from brinkwatch.llm.pages.article import extract_article_text
from brinkwatch.llm.pages.markup import Node, tokenize
from brinkwatch.llm.words import utf8_bytes
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.sources.scratch import materialize

MAX_TERMS = 2000
MERGE_SALT_BUCKETS = 64
_HOST_EXPR = r"nullif(lower(regexp_extract(url, r'^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)', 1)), '')"
_WRAPPER_SCHEMA = "host string, wrapper string"
_SUM_COLUMNS = ("count", "pages", "chars", "link_chars")
_STATS_COLUMNS = (*_SUM_COLUMNS, "constants", "recurs")
_TERM_SCHEMA = f"host string, path string, {' long, '.join(_SUM_COLUMNS)} long, constants array<long>, recurs boolean"
_SLICE_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]


def _parse_page(html: bytes) -> Node:
    return tokenize(html.decode(errors="replace"))


def _infer_page_wrapper(html: bytes) -> wrappers.Term:
    return wrappers.build_page_wrapper(_parse_page(html))


def _iter_host_pages(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    return zip(batch["host"].to_pylist(), utf8_bytes(batch["html"]))


def _merge_wrappers(
    samples: Iterator[wrappers.Term | None], max_terms: int
) -> str | None:
    """Merge the samples into one JSON wrapper, or return None as soon as it is known to exceed `max_terms` terms."""
    wrapper = None
    for sample_count, sample in enumerate(samples, 1):
        if sample is None:
            return None
        wrapper = wrappers.align(wrapper, sample) if wrapper else sample
        if sample_count % 64 == 0 and wrappers.size(wrapper) > max_terms:
            return None
    return wrappers.to_json(wrapper) if wrappers.size(wrapper) <= max_terms else None


def _merge_wrappers_by_host(
    rows: Iterable[tuple], parse: Callable, max_terms: int
) -> Batches:
    """Merge each host's consecutive samples into one wrapper, keeping only that wrapper and one sample in memory."""
    merged = (
        (host, _merge_wrappers((parse(sample) for _, sample in group), max_terms))
        for host, group in groupby(rows, itemgetter(0))
    )
    for chunk in chunk_by_size(merged, _SLICE_BYTES, lambda row: len(row[1] or row[0])):
        yield pa.record_batch(
            [pa.array(column, pa.string()) for column in zip(*chunk)],
            names=["host", "wrapper"],
        )


def _aggregate_term_stats(samples: DataFrame) -> DataFrame:
    """Aggregate each term's statistics over all pages. `samples` must have `host` and `html` columns."""
    schema = to_arrow_schema(StructType.fromDDL(_TERM_SCHEMA))

    def compute_page_stats(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            rows = [
                (host, path, *term.totals)
                for host, html in _iter_host_pages(batch)
                for path, term in wrappers.index_terms_by_path(
                    _infer_page_wrapper(html), host
                ).items()
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    terms = materialize(
        samples.select("host", "html").mapInArrow(compute_page_stats, _TERM_SCHEMA)
    )
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    totals = materialize(
        terms.groupBy("host", "path").agg(*sums, F.bool_or("recurs").alias("recurs"))
    )
    text_hashes = terms.selectExpr("path", "explode(constants) AS text")
    page_counts = text_hashes.groupBy("path", "text").agg(F.count("*").alias("pages"))
    constant_hashes = skew_aware_join(
        page_counts, totals.select("path", "pages"), ["path", "pages"], "left_semi"
    )
    constants = constant_hashes.groupBy("path").agg(
        F.collect_list("text").alias("constants")
    )
    return totals.join(constants, "path", "left").withColumn(
        "constants", F.expr("coalesce(constants, array())")
    )


def infer_wrappers(pages: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Return one row per host of `url`, with its `wrapper` as JSON. Pages without a host or `html` are ignored.

    A host with more than `max_terms` terms instead gets one row per term, with a null `wrapper`, the term's `path` and
    its statistics. Both representations extract the same text from these pages.

    Each task first aligns its own pages. A host's partial wrappers are then merged by salted key, so the final merge
    of even the largest host costs one task at most `MERGE_SALT_BUCKETS` alignments.
    """

    def infer_partial_wrappers(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", _SLICE_BYTES):
            yield from _merge_wrappers_by_host(
                sorted(_iter_host_pages(batch), key=itemgetter(0)),
                _infer_page_wrapper,
                max_terms,
            )

    def merge_partials(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist())
        )
        return _merge_wrappers_by_host(
            rows,
            lambda serialized: serialized and wrappers.from_json(serialized),
            max_terms,
        )

    samples = pages.selectExpr(f"{_HOST_EXPR} AS host", "html").where(
        "host IS NOT NULL AND html != ''"
    )
    partial = samples.mapInArrow(infer_partial_wrappers, _WRAPPER_SCHEMA)
    for keys in (
        ["host", F.expr(f"pmod(xxhash64(wrapper), {MERGE_SALT_BUCKETS})")],
        ["host"],
    ):
        partial = (
            partial.repartition(*keys)
            .sortWithinPartitions("host", "wrapper")
            .mapInArrow(merge_partials, _WRAPPER_SCHEMA)
        )
    merged = materialize(partial)
    large_hosts = merged.where("wrapper IS NULL").select("host")
    if large_hosts.isEmpty():
        terms = pages.sparkSession.createDataFrame([], _TERM_SCHEMA).limit(0)
    else:
        terms = materialize(
            _aggregate_term_stats(
                skew_aware_join(samples, large_hosts, ["host"], "left_semi")
            )
        )
    return merged.where("wrapper IS NOT NULL").unionByName(
        terms, allowMissingColumns=True
    )


def _extract_with_wrappers(
    host_pages: DataFrame, host_wrappers: DataFrame, temp_col: str
) -> DataFrame:
    def extract(batch: pa.RecordBatch) -> list[list[str]]:
        wrapper_jsons = batch[temp_col].to_pylist()
        parsed = {
            serialized: wrappers.from_json(serialized)
            for serialized in set(wrapper_jsons)
            if serialized
        }
        texts = []
        for page, serialized in zip(
            map(_parse_page, utf8_bytes(batch["html"])), wrapper_jsons
        ):
            terms = wrappers.match(parsed[serialized], page) if serialized else None
            if terms is None:
                sample = wrappers.build_page_wrapper(page)
                terms = wrappers.match(
                    (
                        wrappers.align(wrappers.from_json(serialized), sample)
                        if serialized
                        else sample
                    ),
                    page,
                )
            texts.append(extract_article_text(page, terms))
        return [texts]

    joined = skew_aware_join(host_pages, host_wrappers, ["host"], "left").select(
        "page.*", F.col("wrapper").alias(temp_col)
    )
    return with_arrow_columns(
        joined,
        "text string",
        extract,
        reads=["html", temp_col],
        drop=["html", temp_col],
    )


def _extract_with_term_stats(
    host_pages: DataFrame, terms: DataFrame, temp_col: str
) -> DataFrame:
    def list_term_paths(batch: pa.RecordBatch) -> list[list[list[str]]]:
        return [
            [
                list(wrappers.index_terms_by_path(_infer_page_wrapper(html), host))
                for host, html in _iter_host_pages(batch)
            ]
        ]

    def extract(batch: pa.RecordBatch) -> list[list[str]]:
        texts = []
        for page, row in zip(
            map(_parse_page, utf8_bytes(batch["html"])), batch[temp_col].to_pylist()
        ):
            host_stats = {
                term["path"]: tuple(map(term.get, _STATS_COLUMNS))
                for term in json.loads(row["totals"] or "[]")
            }
            wrapper = wrappers.apply_host_stats(
                wrappers.build_page_wrapper(page), row["host"], host_stats
            )
            texts.append(extract_article_text(page, wrappers.match(wrapper, page)))
        return [texts]

    keyed_pages = host_pages.withColumn(
        "digest", F.expr("unhex(sha2(concat_ws('/', host, page.html), 256))")
    )
    path_lists = with_arrow_columns(
        keyed_pages.select("digest", "host", "page.html"),
        "paths array<string>",
        list_term_paths,
        reads=["html"],
        drop=["html"],
    )
    page_paths = materialize(path_lists.dropDuplicates(["digest"])).selectExpr(
        "digest", "explode(paths) AS path"
    )
    by_page = skew_aware_join(
        page_paths, terms.select("path", *_STATS_COLUMNS), ["path"]
    ).groupBy("digest")
    totals = materialize(
        by_page.agg(
            F.to_json(F.collect_list(F.struct("path", *_STATS_COLUMNS))).alias("totals")
        )
    )
    joined = skew_aware_join(keyed_pages, totals, ["digest"], "left").select(
        "page.*", F.struct("host", "totals").alias(temp_col)
    )
    return with_arrow_columns(
        joined,
        "text string",
        extract,
        reads=["html", temp_col],
        drop=["html", temp_col],
    )


def with_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Replace `html` with `text`: the article's blocks, with HTML entities decoded and whitespace collapsed.

    Wrappers are inferred from `pages` unless `host_wrappers` is given. A page that does not match its host's wrapper
    is aligned with it first, and a page with a null or unknown host uses a wrapper built from that page alone. Null or
    empty HTML, or a page without prose, yields empty text. All rows are preserved, and duplicate rows get identical
    text. Pages are never truncated, an existing `text` column is overwritten, and empty input yields empty output.
    """
    temp_col = unique_column_name(pages, "wrapper")
    wrapper_df = (
        infer_wrappers(pages) if host_wrappers is None else materialize(host_wrappers)
    )
    json_wrappers = wrapper_df.where("wrapper IS NOT NULL").select("host", "wrapper")
    terms = wrapper_df.where("wrapper IS NULL")
    host_pages = pages.selectExpr("struct(*) AS page", f"{_HOST_EXPR} AS host")
    if terms.isEmpty():
        return _extract_with_wrappers(host_pages, json_wrappers, temp_col)
    large_hosts = materialize(terms.select("host").distinct())
    small_host_df, large_host_df = (
        skew_aware_join(host_pages, large_hosts, ["host"], how)
        for how in ("left_anti", "left_semi")
    )
    return _extract_with_wrappers(small_host_df, json_wrappers, temp_col).union(
        _extract_with_term_stats(large_host_df, terms, temp_col)
    )
