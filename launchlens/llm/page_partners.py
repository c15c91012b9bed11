"""Find each page's nearest non-duplicate neighbours, skipping any number of duplicates in between.

The duplicate relation is not transitive, so each page needs its own search. The content common to a run of pages can
prove that all of them are duplicates of that page, letting the search skip the run. Only the other runs are scanned.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import tee
from operator import and_
from os.path import commonprefix
from typing import NamedTuple

from launchlens.llm.html_lines import Line

# Pages with the same title are duplicates if at least this fraction of each is shared. Diffing against a duplicate
# cannot identify the template.
DUPLICATE_THRESHOLD = 0.7

# The hash and the length of a line.
LineFingerprint = tuple[int, int]


class Core(NamedTuple):
    """The ``title`` and line fingerprints (``marks``) common to a set of pages.

    ``longest`` is the character count of the longest page in the set.
    """

    title: str
    marks: Counter[LineFingerprint]
    longest: int

    def __and__(self, other: "Core") -> "Core":
        title = self.title if self.title == other.title else ""
        return Core(title, self.marks & other.marks, max(self.longest, other.longest))

    def covers(self, min_share: float) -> bool:
        return (
            sum(length * count for (_, length), count in self.marks.items())
            >= min_share * self.longest
        )

    def all_copies(self) -> bool:
        """Check whether the pages are pairwise duplicates. With more than two pages, False is inconclusive."""
        return self.covers(DUPLICATE_THRESHOLD if self.title else 1)


class Page(NamedTuple):
    """A parsed page. ``lines`` is None for replicas that are used only as partners."""

    page_id: int | None
    url: str | None
    host: str
    place: str
    digest: int
    marks: tuple[LineFingerprint, ...]
    core: Core
    lines: list[Line] | None


class RangeBoundary(NamedTuple):
    """Metadata for one end of a URL range partition whose ``host`` continues into the adjacent partition.

    ``seekers`` summarizes the pages that may need a partner across the boundary, and ``offered`` the candidate partners
    for other partitions. If ``closed``, every incoming search is guaranteed to find a partner here.
    """

    host: str
    seekers: Core
    offered: Core
    closed: bool


class _DuplicateRun(NamedTuple):
    core: Core
    pages: list[Page]


def _group_duplicate_runs(pages: Iterable[Page]) -> Iterator[_DuplicateRun]:
    """Group consecutive pages into runs of pairwise duplicates."""
    core, members = None, []
    for page in pages:
        if members and (intersection := core & page.core).all_copies():
            core = intersection
            members.append(page)
        else:
            if members:
                yield _DuplicateRun(core, members)
            core, members = page.core, [page]
    if members:
        yield _DuplicateRun(core, members)


def _guarantees_partner(pages: Sequence[Page]) -> bool:
    """Check whether the last three pages differ enough that no page can be a duplicate of all of them."""
    cores = [page.core for page in pages[-3:]]
    if not all(
        (core & cores[-1]).covers(2 * DUPLICATE_THRESHOLD - 1) for core in cores[:-1]
    ):
        return True
    # If all three differ in both title and lines, a page can match at most two: one by title and one by lines.
    pairs = (cores[i] & cores[i - 1] for i in range(3))
    return len(cores) == 3 and not any(pair.title or pair.covers(1) for pair in pairs)


def _first_non_duplicate(
    page: Page, runs: Iterable[_DuplicateRun], order_fn: Callable
) -> Page | None:
    candidates = (
        other
        for run in runs
        if not (page.core & run.core).all_copies()
        for other in order_fn(run.pages)
    )
    return next(
        (other for other in candidates if not (page.core & other.core).all_copies()),
        None,
    )


def with_partners(pages: Iterable[Page]) -> Iterator[tuple[Page, Page | None]]:
    """Pair each page that has lines with its nearest non-duplicate. ``pages`` must be sorted and from one host."""
    runs, prev_runs = _group_duplicate_runs(pages), []
    while run := next(runs, None):
        for page in run.pages:
            if page.lines is not None:
                runs, lookahead = tee(runs)
                before = _first_non_duplicate(page, reversed(prev_runs), reversed)
                after = _first_non_duplicate(page, lookahead, iter)
                candidates = filter(None, (before, after))
                yield page, max(
                    candidates,
                    key=lambda other: len(commonprefix([page.place, other.place])),
                    default=None,
                )
        prev_runs.append(run)
        if _guarantees_partner([prev_run.pages[-1] for prev_run in prev_runs[-3:]]):
            del prev_runs[:-3]


def scan_boundary(pages: Iterable[Page]) -> tuple[RangeBoundary, list[Page]]:
    """Return the boundary metadata and the candidate partners for other partitions.

    ``pages`` must be from one host, ordered from the partition boundary inwards.
    """
    candidates, seen, closed = [], set(), False
    for page in pages:
        if (content := (page.core.title, page.marks)) not in seen:
            seen.add(content)
            candidates.append(page)
            if closed := _guarantees_partner(candidates):
                break
    cores = [page.core for page in candidates]
    duplicates_of_first = (core for core in cores if (core & cores[0]).all_copies())
    return (
        RangeBoundary(
            candidates[0].host,
            reduce(and_, duplicates_of_first),
            reduce(and_, cores),
            closed,
        ),
        candidates,
    )


def find_replication_targets(
    boundaries: Mapping[tuple[int, int], RangeBoundary],
) -> dict[tuple[int, int], list[int]]:
    """Map each boundary to the partitions that need its pages.

    Boundaries are keyed by (partition id, side), where side is -1 for the start and 1 for the end.
    """
    targets = {key: [] for key in boundaries}
    for (target_id, side), boundary in boundaries.items():
        source_id = target_id + side
        while (
            source_boundary := boundaries.get((source_id, -side))
        ) and source_boundary.host == boundary.host:
            if not (boundary.seekers & source_boundary.offered).all_copies():
                targets[source_id, -side].append(target_id)
            if source_boundary.closed:
                break
            source_id += side
    return targets
