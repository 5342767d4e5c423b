"""Generate small random tables with many ties, duplicates, nulls and malformed values.

All data is synthetic. The invalid HTML pages and JSON bodies are intentional.
"""

import json
import math
import random

from tests.builders import (
    at,
    date_text,
    fetch,
    write_input_file,
    metro_rows,
    posting,
    request,
    search_page,
)

TITLES = ["machine learning", "Machine Learning", "statistician"]
LOCATIONS = ["Alt, A", "Bay, B", "Cañón, C", " Dale , ", 'Elm "E", E']
LABELS = ["undergrad", "ms", "ms/phd", "phd", "unknown"]
JOB_TITLES = [
    *(None, "", "  "),
    *(
        "DATA clerk",
        "Machine-Learning lead",
        "machine  learning",
        "Chef",
        "Computer Scientist\n",
    ),
]
COORDINATES = [
    None,
    math.nan,
    0.0,
    -0.0,
    0.25,
    0.5,
    1.0,
    1.5,
    -1.0,
    5.1,
    5.3,
    -5.3,
    90.0,
    180.0,
    200.0,
    math.inf,
]
BAD_DATES = [
    None,
    "",
    "just posted",
    "Mon, 31 Jun 2024 00:00:00 GMT",
    "2024-02-30 00:00:00",
    "2024-07-01",
]
MARKUP = [
    *(
        "PhD",
        "Ph.D.",
        "ms",
        "M.S",
        "BS",
        "degree",
        "bachelors",
        "MSc",
        "master",
        "doctoral",
    ),
    *("x", "é", "𝐀", "🚀", "_", "4"),
    *(
        " ",
        " ",
        " ",
        "\n",
        "\x1f",
        "\x00",
        "\xa0",
        ".",
        ";",
        "/",
        "-",
        "<",
        ">",
        "&",
        '"',
        "'",
    ),
    *("<p>", "</p>", "<B>", '<a href="a>ms">', "<a b='", "<br/>", "<p", "</", "<1>"),
    *(
        "<script>",
        "</script>",
        "<SCRIPT a='>'>",
        "</Script >",
        "<style>",
        "</style>",
        "<scripts>",
    ),
    *("<!--", "-->", "<!-- ms -->", "<!DOCTYPE ", "<!", "<?", "?>", "<!>"),
    *(
        "&amp;",
        "&amp",
        "&nbsp",
        "&nbsp;",
        "&eacute;",
        "&period;",
        "&notit;",
        "&nosuch;",
        "&lt;",
        "&Tab;",
        "&fjlig;",
    ),
    *(
        "&#46;",
        "&#x4D;",
        "&#77",
        "&#32;",
        "&#150;",
        "&#0;",
        "&#xD800;",
        "&#99999999999;",
        "&#128640;",
        "&#",
        "&#x",
    ),
]
BROKEN_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        "<html></html>",
        '{"results": [',
        '{"totalResults": 5} x',
        "{'error': 'x'}",
    ),
    *(
        '{"error": 5}',
        '{"totalResults": "5"}',
        '{"totalResults": 5.0}',
        '{"totalResults": 3000000000}',
    ),
    *(
        '{"results": "none"}',
        '{"results": {}}',
        '{"results": [1]}',
        '{"results": [[]]}',
        "{}",
        '{"error": null}',
    ),
]


def random_page(rng: random.Random) -> bytes:
    text = "".join(rng.choices(MARKUP, k=rng.randrange(16)))
    encoding = rng.choice(["utf-8", "utf-8", "utf-8", "utf-8-sig", "latin-1"])
    return text.encode(encoding, "replace")


def write_tables(data_dir, seed: int) -> None:
    for table_name, rows in generate_tables(seed).items():
        write_input_file(data_dir, table_name, rows)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    runs = [
        {"run_id": 1, "title": TITLES[0], "given_locations": None},
        {
            "run_id": 2,
            "title": TITLES[1],
            "given_locations": [LOCATIONS[1], None, LOCATIONS[0], LOCATIONS[1]],
        },
        {"run_id": 3, "title": TITLES[0], "given_locations": []},
    ]
    fetches = [_random_fetch(rng, fetch_id) for fetch_id in range(600)]
    return {
        "postings": [_random_posting(rng, f"k{i}") for i in range(0, 400, 2)],
        "scrape_runs": [
            {**run, "started_at": at(run["run_id"])}
            for run in [*runs, {"run_id": 4, "title": "idle"}]
        ],
        "search_pages": _with_duplicates(rng, _random_search_pages(rng, runs)),
        "raw_responses": _with_duplicates(
            rng,
            [_to_raw_response(rng, page) for page in _random_search_pages(rng, runs)],
        ),
        "posting_pages": _with_duplicates(rng, fetches),
        "gazetteer_lines": [
            {"line_no": 2 * i, "csv_line": line} for i, line in enumerate(_GAZETTEER)
        ],
        "metros": metro_rows(*_METROS),
        "district_centres": [_random_district(rng, index) for index in range(120)],
        "title_labels": [
            {
                "label_id": i,
                "title": rng.choice(TITLES),
                "jobtitle": rng.choice(JOB_TITLES),
                "relevant": rng.choice([True, False, None]),
                "held_out": i % 4 == 0,
            }
            for i in range(60)
        ],
        "degree_reviews": [
            {
                "review_id": i,
                "jobkey": f"k{rng.randrange(90)}",
                "fetch_id": rng.randrange(540, 620),
                "reviewed_at": at(rng.randrange(3)),
                "reviewed_degree": rng.choice([None, *LABELS]),
                "held_out": i % 4 == 0,
            }
            for i in range(150)
        ],
    }


_METROS = [
    ("b ", 0, 0),
    ("A", 0, 1),
    ("C", 0.5, 0.5),
    ("twin of b", 0, 0),
    ("É", 1.5, 1.5),
    ("far", 60, 60),
]
_GAZETTEER = [
    "name,country,subcountry,id",
    "Alt,United States,A,1",
    'Bay,"United States",B',
    "Cañón,United States,C,3,extra,fields",
    " Dale ,United States,",
    '"Elm ""E""",United States,E,5',
    "Alt,United States,A,6",
    '"Fen, Old",United States,"",7',
    ",United States,,",
    "",
    "Short,United States",
    '"Short, too",United States',
    '"Open,United States,G,8',
    "Near,United States ,H,9",
    "Near,united states,H,10",
    "#Back\\slash,United States,I\\,11",
]


def _random_url(rng):
    return rng.choice(
        [
            None,
            "",
            "https://agency.example",
            "https://agency.example",
            *[f"u{rng.randrange(300)}"] * 4,
        ]
    )


def _random_fetch(rng, fetch_id) -> dict:
    body = rng.choice([None, *[random_page(rng)] * 9])
    return fetch(
        fetch_id,
        None,
        body,
        url=_random_url(rng) or "",
        fetched_at=at(rng.randrange(40) / 2),
    )


def _random_district(rng, index) -> dict:
    centre = {name: rng.randint(-8, 16) / 8 for name in ("lat", "lon")}
    return {"district_id": 500 - index, "district": f"d{index % 50}", **centre}


def _random_fields(rng) -> dict:
    return {
        "jobtitle": rng.choice(JOB_TITLES),
        "url": _random_url(rng),
        "latitude": rng.choice(COORDINATES),
        "longitude": rng.choice(COORDINATES),
        "company": rng.choice(
            [None, "", "Acme", "acme", "Acme ", f"c{rng.randrange(30)}"]
        ),
        "snippet": rng.choice([None, "text"]),
    }


def _random_posting(rng, jobkey) -> dict:
    titles = rng.choices([None, *TITLES, TITLES[0]], k=rng.randrange(4))
    locations = rng.choices([None, *LOCATIONS[:3]], k=rng.randrange(3))
    locations += [
        f"town {rng.randrange(60)}"
        for _ in range(rng.choice([0] * 12 + [1, 1, 2, 2, 14]))
    ]
    label = rng.choice([None, "", "diploma", *LABELS, *LABELS])
    state = {"finished_processing": rng.random() < 0.75}
    return posting(
        jobkey,
        rng.randrange(-4, 30) * 200_000,
        titles,
        locations,
        label,
        **state,
        **_random_fields(rng),
    )


def _random_hit(rng):
    if rng.random() < 0.04:
        return None
    jobkey = rng.choice([None, "", "k0", "k1", *[f"k{rng.randrange(150)}"] * 12])
    post_date = (
        rng.choice(BAD_DATES)
        if rng.random() < 0.08
        else date_text(rng.randrange(24, 60) * 200_000)
    )
    return {"jobkey": jobkey, "post_date": post_date, **_random_fields(rng)}


def _random_search_pages(rng, runs) -> list[dict]:
    pages = []
    for run in runs:
        for loc_ord in (0, 1, 1, 2, 3, 4, 5, 6, 7, 8):
            search_params = {
                "run_id": run["run_id"],
                "title": run["title"],
                "loc_ord": loc_ord,
            }
            search_params["loc"] = rng.choice([*LOCATIONS, "unplanned"])
            offsets = [
                offset for offset in (0, 25, 50, 75) if rng.random() < 0.93
            ] + rng.sample([0, 25, 10, -25, 150], 1)
            for offset in offsets:
                results = rng.choice(
                    [
                        None,
                        [],
                        *[[_random_hit(rng) for _ in range(rng.randint(1, 6))]] * 20,
                    ]
                )
                total = rng.choice([None, -5, 0, 25, 26, *[100] * 12])
                error = rng.choice(["", "limit reached", *[None] * 22])
                page = search_page(
                    len(pages),
                    offset,
                    results,
                    total_results=total,
                    error_message=error,
                    **search_params,
                )
                pages.append(page | {"fetched_at": at(rng.randrange(12) * 900.25)})
    return pages


def _to_raw_response(rng, page) -> dict:
    def to_json_object(hit):
        finite_fields = {
            name: value
            for name, value in hit.items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        json_fields = {
            "date" if name == "post_date" else name: value
            for name, value in finite_fields.items()
        }
        return json_fields | {
            rng.choice(["unknown"] * 20 + list(json_fields)): rng.choice(
                [7, "7", True, [1], {"a": 1}]
            )
        }

    body = {
        "totalResults": page["total_results"],
        "error": page["error_message"],
        "asked": {"error": 1},
    }
    if page["results"] is not None:
        body["results"] = [hit and to_json_object(hit) for hit in page["results"]]
    body_json = json.dumps(
        body, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    if rng.random() < 0.2:
        body_json = rng.choice(BROKEN_BODIES)
    return {name: page[name] for name in request(0)} | {"body_json": body_json}


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows
