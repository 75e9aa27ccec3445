"""Detection of site template (boilerplate) lines in web pages."""

from __future__ import annotations

from os.path import commonprefix
from typing import TypedDict

from lexitally.llm.tasks.alignment import longest_common_subsequence
from lexitally.llm.tasks.markup import FURNITURE

_N_PARTNERS = 2


class PageOutline(TypedDict):
    """A page's host and path, with the hashes of its title and lines."""

    host: str
    path: str
    title: int
    lines: list[int]


def template_lines(
    page: PageOutline, roles: list[int], nearby: list[PageOutline | None]
) -> list[bool]:
    """Return a flag per line that is true if the line aligns with every reference page.

    Reference pages are the same-host pages with the longest common path prefix. Duplicates of the
    page (same path and title, or containing all of its content lines) are skipped because they
    carry no information about the template.
    """
    content_positions = {
        position for position, role in enumerate(roles) if role != FURNITURE
    }
    same_host = [
        other for other in nearby if other and other["host"] == page["host"] != ""
    ]
    same_host.sort(key=lambda other: -len(commonprefix([page["path"], other["path"]])))
    alignments = (
        set(longest_common_subsequence(page["lines"], other["lines"]))
        for other in same_host
        if (other["path"], other["title"]) != (page["path"], page["title"])
    )
    top_alignments = [
        shared for shared in alignments if not content_positions <= shared
    ][:_N_PARTNERS]
    template_positions = set.intersection(*top_alignments) if top_alignments else set()
    return [position in template_positions for position in range(len(roles))]
