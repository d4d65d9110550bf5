"""Extract the main text of web pages using a wrapper inferred for each host.

A wrapper is stored as one bounded-size row per host and path, so a host can have any number of
pages and layouts. See ``wrappers`` for how rows are inferred and ``articles`` for how they are used.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clipyard.llm.articles import WrapperEntry, ArticleExtractor
from clipyard.llm.frames import stashed_column, stash_columns, restore_columns
from clipyard.llm.markup import Tokenizer
from clipyard.llm.page_tree import (
    Node,
    get_candidate_texts,
    parse_page,
    fingerprint_article,
)
from clipyard.llm.text import host_of, encode_utf8
from clipyard.llm.wrappers import Term, generalize_template, build_template
from clipyard.operators.skew import splittable_join
from clipyard.session import get_shuffle_partitions
from clipyard.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialized_for,
)

# Each row is either a wrapper part or an occurrence of an article's text at a path. A null
# checksum only records that the article has some text at that path.
_OBSERVATION_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "path": pa.int64(),
        "part": pa.string(),
        "checksum": pa.int64(),
        "witness": pa.int32(),
    }
)

# Articles can share quotes and passages. Where text varies, it only counts as boilerplate if it
# occurs in at least this many distinct articles and this fraction of those with text at its path.
_MIN_RECURRING_ARTICLES = 5
_MIN_RECURRING_RATIO = 0.75

_MAX_BUFFERED_PARTS = 2**15
_WRAPPER_CACHE_SIZE = 256


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Align all elements at each ``host`` and ``path`` into one template ``part``, stored as JSON.

    ``recurring`` holds the checksums of texts that most articles have at that path, even alongside
    other text. Each task aligns its pages locally, and only the parts are shuffled and merged in two
    stages, so skewed hosts are supported. Nothing is pruned, and every text is counted.
    """
    spark = pages.sparkSession
    schema = from_arrow_schema(_OBSERVATION_SCHEMA)
    host_pages = pages.select(host_of(col("url")), encode_utf8(col("html"))).toDF(
        "host", "html"
    )
    with materialized_for(
        spark, host_pages.mapInArrow(_extract_observations, schema)
    ) as observations:
        parts = observations.where(isnotnull("part"))
        salt = pmod(xxhash64("part"), lit(math.isqrt(get_shuffle_partitions(spark))))
        for partition_keys in (["host", "path", salt], ["host", "path"]):
            parts = parts.repartition(*partition_keys).sortWithinPartitions(
                "host", "path", "part"
            )
            parts = parts.mapInArrow(_merge_parts, schema)
        recurring = _find_recurring_texts(observations.where(isnull("part")))
        parts = parts.select("host", "path", "part")
        return materialize(parts.join(recurring, ["host", "path"], "left"))


def extract_main_text(
    pages: DataFrame, wrappers: DataFrame | None = None, max_wrapper_bytes: int = 2**17
) -> DataFrame:
    """Extract the article from each page's full ``html`` into ``text``, one block per line.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    By default, ``wrappers`` are inferred from ``pages``. A page whose host has no wrapper is
    processed independently, and pages with a null ``url`` are treated as one host. Wrappers up to
    ``max_wrapper_bytes`` are joined in full. For larger ones, each page is joined only to the rows
    for its own paths, which are all it needs.

    Null pages and pages without an article produce empty text. Malformed HTML is parsed roughly as
    a browser would parse it. Duplicate rows get the same text and do not cause it to be treated as
    boilerplate. If two elements are equally likely to be the article, the first is selected.
    """

    @arrow_udf("string")
    def extract_articles(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parse_html = _make_page_parser()
        unpack_entries = lru_cache(_WRAPPER_CACHE_SIZE)(_unpack_wrapper_entries)

        def extract_page_text(html: pa.Scalar, entries: pa.Scalar) -> str:
            return "\n".join(
                ArticleExtractor(
                    parse_html(html), unpack_entries(entries.as_py() or "")
                ).article()
            )

        for columns in batches:
            yield pa.array(map(extract_page_text, *columns), pa.string())

    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    line = concat_ws("|", "path", "part", col("recurring").cast("array<string>"))
    wrapper_lines = wrappers.select("host", "path", line.alias("line"))
    joined_df = _with_wrapper_entries(
        stash_columns(pages, host=host_of(col("url"))), wrapper_lines, max_wrapper_bytes
    )
    return restore_columns(
        joined_df,
        extract_articles(encode_utf8(stashed_column("html")), "places").alias("text"),
    )


def _make_page_parser() -> Callable[[pa.Scalar], list[Node]]:
    tokenizer = Tokenizer()
    return lambda html: parse_page(
        tokenizer.tokens(html.as_py().decode(errors="replace"))
    )


def _to_observation_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_OBSERVATION_SCHEMA))
    )


class _PartAligner(dict):
    """A per-task buffer that aligns and merges template parts by host and path."""

    def add(self, key: tuple[str, int], part: Term) -> None:
        if self.setdefault(key, part) is not part:
            generalize_template(self[key], part)

    def drain(self) -> pa.RecordBatch:
        rows = [(*key, part.to_json(), None, None) for key, part in self.items()]
        self.clear()
        return _to_observation_batch(rows)


def _extract_observations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Align a partition's pages by host, yielding template parts and text occurrences."""
    parse_html = _make_page_parser()
    aligner = _PartAligner()
    for batch in batches:
        occurrences = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            nodes = parse_html(html)
            texts = get_candidate_texts(nodes[0])
            fingerprints = [fingerprint_article(texts)]
            for node in nodes:
                if not node.text:
                    aligner.add((host, node.path), build_template(node, fingerprints))
            text_keys = {
                (text.path, checksum)
                for text in texts
                for checksum in (text.checksum, None)
            }
            occurrences += [
                (host, path, None, checksum, *fingerprints)
                for path, checksum in text_keys
            ]
            if len(aligner) >= _MAX_BUFFERED_PARTS:
                yield aligner.drain()
        yield _to_observation_batch(occurrences)
    yield aligner.drain()


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge template parts by host and path. Consecutive rows with the same key yield one part."""
    aligner = _PartAligner()
    for batch in batches:
        for *key, part in zip(
            *(batch[name].to_pylist() for name in ("host", "path", "part"))
        ):
            if len(aligner) >= _MAX_BUFFERED_PARTS and tuple(key) not in aligner:
                yield aligner.drain()
            aligner.add(tuple(key), Term.from_json(part))
    yield aligner.drain()


def _find_recurring_texts(occurrences: DataFrame) -> DataFrame:
    counts = (
        occurrences.groupBy("host", "path", "checksum")
        .agg(count_distinct("witness").alias("n_articles"))
        .where(col("n_articles") >= _MIN_RECURRING_ARTICLES)
        .withColumn("place", struct("host", "path"))
    )
    totals = counts.where(isnull("checksum")).selectExpr("place", "n_articles AS n_all")
    return (
        splittable_join(counts.where(isnotnull("checksum")), totals, "place")
        .where(col("n_articles") >= _MIN_RECURRING_RATIO * col("n_all"))
        .groupBy("host", "path")
        .agg(collect_list("checksum").alias("recurring"))
    )


def _pack_lines(output_col: str) -> Column:
    return array_join(collect_list("line"), "\n").alias(output_col)


def _unpack_wrapper_entries(packed: str) -> Callable[[int], WrapperEntry | None]:
    """Return a function that looks up packed wrapper entries by path, parsing each on first use."""
    lines_by_path = dict(line.split("|", 1) for line in packed.splitlines())

    @cache
    def get_entry(path: int) -> WrapperEntry | None:
        if str(path) not in lines_by_path:
            return None
        part, *recurring = lines_by_path[str(path)].split("|")
        return WrapperEntry(Term.from_json(part), set(map(int, recurring)))

    return get_entry


def _with_wrapper_entries(
    pages: DataFrame, wrapper_lines: DataFrame, max_bytes: int
) -> DataFrame:
    """Add ``places``, the host's packed wrapper entries, covering at least the page's own paths."""
    wrapper_sizes = wrapper_lines.groupBy("host").agg(
        F.sum(length("line")).alias("n_bytes")
    )
    large_hosts, metrics = materialize_with_metrics(
        wrapper_sizes.where(col("n_bytes") > max_bytes).select("host"),
        n_large=count("*"),
    )
    small_wrappers = (
        splittable_join(wrapper_lines, large_hosts, "host", "anti")
        .groupBy("host")
        .agg(_pack_lines("places"))
    )
    small_wrappers = materialize(small_wrappers)
    if not metrics["n_large"]:
        return splittable_join(pages, small_wrappers, "host", "left")

    @arrow_udf("array<bigint>")
    def extract_paths(html_batch: pa.Array) -> pa.Array:
        paths = (
            {node.path for node in nodes}
            for nodes in map(_make_page_parser(), html_batch)
        )
        return pa.array(map(list, paths), pa.list_(pa.int64()))

    html = encode_utf8(stashed_column("html"))
    join_key = struct("host", "path").alias("place")
    pages = pages.withColumn("page", concat("host", sha2(html, 256)))
    page_paths = splittable_join(pages, large_hosts, "host", "semi")
    page_paths = materialize(
        page_paths.select("page", "host", extract_paths(html).alias("paths"))
    )
    page_paths = page_paths.dropDuplicates(["page"]).withColumn(
        "path", explode("paths")
    )
    page_entries = splittable_join(
        page_paths.select("page", join_key),
        wrapper_lines.select(join_key, "line"),
        "place",
    )
    pages = splittable_join(
        pages, page_entries.groupBy("page").agg(_pack_lines("own")), "page", "left"
    )
    pages = splittable_join(pages, small_wrappers, "host", "left")
    return pages.withColumn("places", coalesce("places", "own"))
