"""Extract articles by removing the lines a page shares with its nearest neighbour on the same site.

Pages with adjacent URLs use the same template. Their lines are aligned by longest common subsequence, and aligned
lines are treated as boilerplate. Diffing cannot detect non-article content that varies between pages (adverts,
comments, teasers), so that is identified by markup and position.

Pages are parsed map-side, and only their lines are shuffled, once, into URL range partitions. A large site that spans
several partitions gets an extra parsing pass to find pages that may be partners for another partition, and their line
hashes are replicated there. Every page therefore finds its nearest non-duplicate neighbours regardless of partitioning.
"""

import struct
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, pairwise
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from launchlens.llm.alignment import lcs_positions
from launchlens.llm.batches import Rows, map_rows
from launchlens.llm.corpus import sanitized_text
from launchlens.llm.html_lines import (
    FURNITURE,
    HEADING,
    HEADLINE,
    LINKS,
    TEXT,
    Line,
    parse_page,
)
from launchlens.llm.page_partners import (
    Core,
    RangeBoundary,
    LineFingerprint,
    Page,
    find_replication_targets,
    scan_boundary,
    with_partners,
)
from launchlens.runtime import checkpoint

# The body is the first container with at least this fraction of the largest one's text, since comments may be longer.
BODY_SHARE_AFTER_HEADLINE = 0.2
BODY_SHARE_WITHOUT_HEADLINE = 0.5

_HOST_AND_PATH = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)
_LINE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "role": pa.int8(),
        "container": pa.int32(),
        "in_article": pa.bool_(),
    }
)
_FINGERPRINT_FORMAT = "<QI"
# A page has ``lines`` in its own partition. Replicas carry only the line fingerprints (``marks``).
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.string(),
        "place": pa.string(),
        "digest": pa.int64(),
        "title": pa.string(),
        "lines": pa.list_(_LINE_TYPE),
        "marks": pa.binary(),
        "range": pa.int32(),
        "side": pa.int8(),
    }
)
_CORE_TYPE = pa.struct(
    {"title": pa.string(), "marks": pa.binary(), "longest": pa.int64()}
)
_BOUNDARY_TYPE = pa.struct(
    {
        "host": pa.string(),
        "seekers": _CORE_TYPE,
        "offered": _CORE_TYPE,
        "closed": pa.bool_(),
    }
)
_BOUNDARY_PAGE_SCHEMA = _PAGE_SCHEMA.append(pa.field("edge", _BOUNDARY_TYPE))
ARTICLE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "partner_id": pa.int64(),
        "n_shared_lines": pa.int64(),
    }
)


def shared_lines(
    fingerprints: Sequence[LineFingerprint],
    other_fingerprints: Sequence[LineFingerprint],
) -> set[int]:
    """Return the indices of the lines in a longest common subsequence with the other page."""
    codes = {
        fp: code for code, fp in enumerate(set(fingerprints) & set(other_fingerprints))
    }
    indices = [i for i, fp in enumerate(fingerprints) if fp in codes]
    left, right = (
        np.array([codes[fp] for fp in page if fp in codes])
        for page in (fingerprints, other_fingerprints)
    )
    return {indices[position] for position in lcs_positions(left, right)}


def _find_body_container(lines: Iterable[Line], min_share: float) -> int | None:
    """Return the first container whose text length is at least ``min_share`` of the largest container's."""
    char_counts = Counter()
    for line in lines:
        char_counts[line.container] += len(line.text)
    min_chars = min_share * max(char_counts.values(), default=0)
    return next(
        (container for container, size in char_counts.items() if size >= min_chars),
        None,
    )


def article_lines(lines: Sequence[Line], shared: set[int]) -> list[str]:
    """Return the lines from the headline to the end of the article body, with boilerplate removed.

    A container with any shared line is treated as boilerplate, and consecutive links as a menu. Two articles may quote
    the same sentence, however, so a shared line in the body container is kept if it lies between unshared paragraphs
    or inside the element marked up as the article.
    """
    unshared = [
        i for i, line in enumerate(lines) if line.role >= TEXT and i not in shared
    ]
    in_article = [
        i for i, line in enumerate(lines) if line.role >= TEXT and line.in_article
    ]
    headline = next(
        (i for i in chain(in_article, unshared) if lines[i].role == HEADLINE), None
    )
    candidates = in_article or [
        i for i in unshared if headline is None or i >= headline
    ]
    if not candidates:
        return []
    min_share = (
        1
        if in_article
        else (
            BODY_SHARE_WITHOUT_HEADLINE
            if headline is None
            else BODY_SHARE_AFTER_HEADLINE
        )
    )
    body_candidates = [i for i in candidates if i != headline]
    if headline is not None and body_candidates:
        # A template heading starts a new section, such as the comments.
        section_starts = (
            i for i in shared if i > body_candidates[0] and lines[i].role == HEADING
        )
        body_candidates = body_candidates[
            : bisect_right(body_candidates, min(section_starts, default=len(lines)))
        ]
    body = _find_body_container((lines[i] for i in body_candidates), min_share)
    span = in_article or [
        i for i in candidates if i == headline or lines[i].container == body
    ]

    template_containers = {lines[i].container for i in shared} - {body}
    links = {i for i, line in enumerate(lines) if line.role == LINKS}
    menus = {i for i in links if {i - 1, i + 1} & links or lines[i].container != body}
    selected = {
        i
        for i in range(span[0], span[-1] + 1)
        if lines[i].container not in template_containers
    } - menus
    if headline is not None and headline <= span[-1]:
        selected.add(headline)
    return [lines[i].text for i in sorted(selected) if lines[i].role != FURNITURE]


def _fingerprint_lines(lines: Iterable[Line]) -> Iterator[LineFingerprint]:
    return ((xxh3_64_intdigest(line.text.encode()), len(line.text)) for line in lines)


def _pack_fingerprints(fingerprints: Iterable[LineFingerprint]) -> bytes:
    return b"".join(struct.pack(_FINGERPRINT_FORMAT, *fp) for fp in fingerprints)


def _pack_boundary(boundary: RangeBoundary) -> tuple:
    cores = (
        (title, _pack_fingerprints(counts.elements()), max_chars)
        for title, counts, max_chars in (boundary.seekers, boundary.offered)
    )
    return boundary.host, *cores, boundary.closed


def _unpack_boundary(packed: tuple) -> RangeBoundary:
    host, *packed_cores, closed = packed
    cores = (
        Core(title, Counter(struct.iter_unpack(_FINGERPRINT_FORMAT, buffer)), max_chars)
        for title, buffer, max_chars in packed_cores
    )
    return RangeBoundary(host, *cores, closed)


def _rows_to_pages(rows: Rows) -> Iterator[Page]:
    """Convert rows to pages. Consecutive identical pages share their content objects to save memory."""
    prev_content = None
    for page_id, url, host, sort_key, digest, title, line_dicts, packed, *_ in rows:
        if (title, line_dicts, packed) != prev_content:
            prev_content = title, line_dicts, packed
            lines = (
                None if line_dicts is None else [Line(**line) for line in line_dicts]
            )
            fingerprints = tuple(
                struct.iter_unpack(_FINGERPRINT_FORMAT, packed)
                if lines is None
                else _fingerprint_lines(lines)
            )
            core = Core(
                title, Counter(fingerprints), sum(length for _, length in fingerprints)
            )
        yield Page(page_id, url, host, sort_key, digest, fingerprints, core, lines)


def _parse_pages(rows: Rows, lower_bounds: Sequence[str]) -> Rows:
    for page_id, url, host, sort_key, digest, html in rows:
        yield page_id, url, host, sort_key, digest, *parse_page(
            html
        ), None, bisect_right(lower_bounds, sort_key) - 1, None


def _boundary_candidates(
    rows: Rows,
    lower_bounds: Sequence[str],
    boundary_hosts: Mapping[tuple[int, int], str],
) -> Rows:
    """Yield each page's line fingerprints once for each boundary of its partition that its host spans."""
    for page_id, _, host, sort_key, digest, html in rows:
        partition_id = bisect_right(lower_bounds, sort_key) - 1
        if sides := [
            side for side in (-1, 1) if boundary_hosts.get((partition_id, side)) == host
        ]:
            title, lines = parse_page(html)
            page = (
                page_id,
                None,
                host,
                sort_key,
                digest,
                title,
                None,
                _pack_fingerprints(_fingerprint_lines(lines)),
            )
            yield from ((*page, partition_id, side) for side in sides)


def _select_boundary_pages(rows: Rows) -> Rows:
    """Yield the candidate partners at each boundary. The first one carries the boundary metadata."""
    for key, group in groupby(rows, itemgetter(-2, -1)):
        boundary, candidates = scan_boundary(_rows_to_pages(group))
        for page in candidates:
            fields = (
                page.page_id,
                None,
                page.host,
                page.place,
                page.digest,
                page.core.title,
            )
            yield *fields, None, _pack_fingerprints(page.marks), *key, (
                _pack_boundary(boundary) if page is candidates[0] else None
            )


def _replicate_boundary_pages(candidates: DataFrame, num_partitions: int) -> DataFrame:
    """Replicate boundary pages to each other partition that may need them as partners."""
    order = F.struct("place", "title", "digest")
    boundary_order = "side", F.when(F.col("side") < 0, order), order.desc()
    sorted_pages = candidates.repartitionById(
        num_partitions, "range"
    ).sortWithinPartitions("range", *boundary_order)
    selected = checkpoint(
        map_rows(sorted_pages, _select_boundary_pages, _BOUNDARY_PAGE_SCHEMA)
    )
    boundary_rows = (
        selected.filter("edge IS NOT NULL").select("range", "side", "edge").collect()
    )
    boundaries = {
        (partition_id, side): _unpack_boundary(packed)
        for partition_id, side, packed in boundary_rows
    }
    targets_bc = candidates.sparkSession.sparkContext.broadcast(
        find_replication_targets(boundaries)
    )

    def replicate(rows: Rows) -> Rows:
        return (
            (*page, target, None)
            for *page, source, side in rows
            for target in targets_bc.value[source, side]
        )

    return map_rows(selected.drop("edge"), replicate, _PAGE_SCHEMA)


def _extract_partition(rows: Rows) -> Rows:
    for host, pages in groupby(_rows_to_pages(rows), attrgetter("host")):
        for page, partner in (
            with_partners(pages) if host else ((page, None) for page in pages)
        ):
            shared = shared_lines(page.marks, partner.marks) if partner else set()
            text = "\n".join(article_lines(page.lines, shared))
            yield page.page_id, page.url, text, (
                partner.page_id if partner else None
            ), len(shared)


def extract_articles(pages: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Extract article ``text``, ``partner_id`` and ``n_shared_lines`` per row of ``page_id``, ``url`` and ``html``.

    Each host's pages are sorted by path, query and id. A page's partner is the nearest preceding or following
    non-duplicate, whichever shares the longer prefix; ties go to the preceding page. A page with a null URL, or whose
    host has only duplicates of it, has no partner and is extracted from markup alone. Null or empty html produces
    empty text, and pages are never truncated. Duplicate rows and rows with null ids each produce an output row. Empty
    input returns no rows, and other columns are ignored. ``num_partitions`` defaults to the larger of the input's
    partition count and the default parallelism, and does not affect the result.
    """
    sc = pages.sparkSession.sparkContext
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    sort_key = F.concat_ws("\t", F.lower(host), path, F.lpad(F.hex("page_id"), 16, "0"))
    typed = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitized_text("html").alias("html"),
    )
    keyed = typed.select(
        "page_id", "url", F.lower(host).alias("host"), sort_key.alias("place"), "html"
    )
    hashed = keyed.select(
        "page_id", "url", "host", "place", F.xxhash64("html").alias("digest"), "html"
    )

    num_partitions = num_partitions or max(
        typed.rdd.getNumPartitions(), sc.defaultParallelism
    )
    partitioned = hashed.select("place", "host").repartitionByRange(
        num_partitions, "place"
    )
    by_range = partitioned.withColumn("range", F.spark_partition_id()).groupBy("range")
    bound_col = F.struct("place", "host")
    bounds = sorted(
        by_range.agg(F.min(bound_col), F.max(bound_col)).drop("range").collect()
    )
    boundary_hosts = {}
    for partition_id, ((_, last), (first, _)) in enumerate(pairwise(bounds)):
        if last.host and last.host == first.host:
            boundary_hosts[partition_id, 1] = boundary_hosts[partition_id + 1, -1] = (
                last.host
            )
    lower_bounds_bc = sc.broadcast([first.place for first, _ in bounds])
    hosts_bc = sc.broadcast(boundary_hosts)

    parsed = map_rows(
        hashed, lambda rows: _parse_pages(rows, lower_bounds_bc.value), _PAGE_SCHEMA
    )
    if boundary_hosts:
        candidates = map_rows(
            hashed,
            lambda rows: _boundary_candidates(
                rows, lower_bounds_bc.value, hosts_bc.value
            ),
            _PAGE_SCHEMA,
        )
        parsed = parsed.union(_replicate_boundary_pages(candidates, len(bounds)))
    sorted_pages = parsed.repartitionById(
        max(len(bounds), 1), "range"
    ).sortWithinPartitions("place", "title", "digest")
    return map_rows(sorted_pages, _extract_partition, ARTICLE_SCHEMA)
