"""Slow, sequential reference implementations of jobs whose results are hard to express in SQL."""

import copy
import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from functools import cache

SEARCH_KEY = ("run_id", "loc_ord", "title", "loc")
PAGE_KEY = (*SEARCH_KEY, "result_start", "response_id")


def epoch(text):
    if not text or not re.search(r"\d\d:\d\d:\d\d", text):
        return None
    for parse in (datetime.fromisoformat, parsedate_to_datetime):
        try:
            instant = parse(text.strip())
        except ValueError:
            continue
        return instant.replace(tzinfo=instant.tzinfo or UTC).timestamp()
    return None


def parsed(response, whole=False) -> dict:
    """Parse a raw response into a search page. With ``whole``, keep unknown hit fields and accept date-only values."""
    field_types = dict.fromkeys(
        ("jobkey", "jobtitle", "url", "date", "company", "snippet"), (str,)
    )
    field_types |= dict.fromkeys(("latitude", "longitude"), (int, float))

    def parse_hit(result):
        valid_fields = {
            name: types[-1](result[name])
            for name, types in field_types.items()
            if type(result.get(name)) in types
        }
        hit = dict.fromkeys(field_types) | valid_fields
        hit["post_date"] = hit.pop("date")
        if whole:
            hit["post_date"] = re.sub(
                r"^ *(\d{4}-\d\d-\d\d) *$", r"\1 00:00:00", hit["post_date"] or ""
            )
            hit["extra_json"] = json.dumps(
                {
                    name: value
                    for name, value in result.items()
                    if name not in field_types
                }
            )
            hit["promoted"] = (
                result["promoted"] if type(result.get("promoted")) is bool else None
            )
        return hit

    try:
        body = json.loads(response["body_json"], parse_constant=int)
        error, total, results = map(body.get, ("error", "totalResults", "results"))
        assert isinstance(error, str | None) and isinstance(results, list | None)
        assert total is None or (type(total) is int and -(2**31) <= total < 2**31)
        hits = results and [
            None if result is None else parse_hit(result) for result in results
        ]
    except (AssertionError, AttributeError, TypeError, ValueError):
        error, total, hits = "malformed", None, None
    return response | {"error_message": error, "total_results": total, "results": hits}


class Postings:
    """An in-memory postings table that merges pages sequentially."""

    def __init__(self, rows):
        self.rows = {row["jobkey"]: copy.deepcopy(row) for row in rows}
        self.marks = {}
        for row in self.rows.values():
            self._note(row)

    def merge(self, pages, strict_order=False) -> list[dict]:
        """Merge one batch and return its accepted pages."""
        searches = defaultdict(dict)
        for page in sorted(pages, key=lambda page: page["response_id"]):
            searches[tuple(page[name] for name in SEARCH_KEY)][
                page["result_start"]
            ] = page
        watermarks = self.marks if strict_order else dict(self.marks)
        accepted_pages = []
        for search_key, pages_by_offset in sorted(searches.items()):
            watermark = watermarks.get(search_key[2:])
            pages_read = list(_iter_read_pages(pages_by_offset, watermark))
            accepted_pages += [
                {name: page[name] for name in PAGE_KEY} | {"mark": watermark}
                for page in pages_read
            ]
            hits = [
                hit
                for page in pages_read
                for hit in page["results"] or []
                if hit and hit["jobkey"]
            ]
            last_hits = {
                hit["jobkey"]: hit
                for hit in hits
                if epoch(hit["post_date"]) is not None
            }
            for hit in last_hits.values():
                self._store(hit, *search_key[2:])
        return accepted_pages

    def merge_run_by_run(self, pages) -> "Postings":
        for run_id in sorted({page["run_id"] for page in pages}):
            self.merge([page for page in pages if page["run_id"] == run_id])
        return self

    def enrich(self, labelled_fetches) -> "Postings":
        sorted_fetches = sorted(labelled_fetches, key=lambda row: -row["fetch_id"])
        labels_by_url = {
            row["url"]: row["degree_classification"] for row in sorted_fetches
        }
        for row in self.rows.values():
            if not row["finished_processing"] and row["url"] in labels_by_url:
                row.update(
                    finished_processing=True,
                    degree_classification=labels_by_url[row["url"]],
                )
        return self

    def flat(self) -> list[dict]:
        def join_values(values):
            return "|".join(value for value in values if value is not None)

        array_columns = ("search_title", "search_location")
        return [
            row | {name: join_values(row[name]) for name in array_columns}
            for row in self.rows.values()
        ]

    def _store(self, hit, title, loc):
        default_fields = {
            "search_title": [],
            "search_location": [],
            "finished_processing": False,
            "degree_classification": None,
        }
        row = self.rows.setdefault(
            hit["jobkey"], hit | default_fields | {"post_date": epoch(hit["post_date"])}
        )
        for name, value in (("search_title", title), ("search_location", loc)):
            row[name] += [value] * (value not in row[name])
        self._note(row)

    def _note(self, row):
        for title in row["search_title"]:
            for loc in row["search_location"]:
                self.marks[title, loc] = max(
                    self.marks.get((title, loc), row["post_date"]), row["post_date"]
                )


def _iter_read_pages(pages_by_offset, watermark):
    for offset in range(0, pages_by_offset.get(0, {}).get("total_results") or 0, 25):
        page = pages_by_offset.get(offset)
        if page is None or page["error_message"] is not None:
            return
        first_hit_date = epoch(((page["results"] or [None])[0] or {}).get("post_date"))
        if watermark is not None and (
            first_hit_date is None or first_hit_date <= watermark
        ):
            return
        yield page


def raw_nodes(page) -> list[str]:
    """Split HTML into non-blank raw nodes, naively trying every markup pattern at each '<' regardless of cost."""
    tag_end_pattern = r"""(?:[^>"']|"[^"]*"|'[^']*')*>"""
    script_style_pattern = rf"<(script|style)(?=[\s/>]){tag_end_pattern}.*?(?:</\1(?=[\s/>]){tag_end_pattern}|\Z)"
    parts = re.split(
        rf"(?is){script_style_pattern}|</?[a-z]{tag_end_pattern}|(<!--.*?-->|<(?:!(?!--)|\?)[^>]*>)",
        page,
    )
    return [
        part
        for index, part in enumerate(parts)
        if index % 3 != 1 and part and part.strip()
    ]


def greedy_cover(item_lists, target_coverage, slack=0.0) -> set:
    """Greedily select the item with the highest marginal gain until ``target_coverage`` is reached.

    Each gain is scaled by a hash-based factor between 1 and 1 + ``slack``.
    """

    @cache
    def get_jitter_factor(item):
        return 1 + slack * (int(hashlib.md5(item.encode()).hexdigest()[:8], 16) / 2**32)

    uncovered = [
        items for items in (set(items) - {None} for items in item_lists) if items
    ]
    max_uncovered = len(uncovered) * (1 - target_coverage)
    selected_items = set()
    while len(uncovered) > max_uncovered:
        gains = Counter(item for items in uncovered for item in items)
        best_item = min(
            gains, key=lambda item: (-gains[item] * get_jitter_factor(item), item)
        )
        selected_items.add(best_item)
        uncovered = [items for items in uncovered if best_item not in items]
    return selected_items


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
