"""A small, skewed dataset of edge cases, in which one hot key holds about a third of each table.

All data is synthetic, including the deliberately corrupted lines, pages and images.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.frames import arrow_schema
from tallyloom.sources.tables import SCHEMAS
from tallyloom.vocabulary import LANGUAGES
from tests.support import png_files

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
WORDS = [
    "tea",
    "Tea",
    "eat",
    "ate",
    "bar",
    "a",
    "at",
    "rat",
    "tee",
    "é",
    "e\u0301",
    "😀a",
    "\uffee",
    "ра",
    "a-t",
    "t a",
]
DIARY_HEADER = (
    "case_id,teage,t010101,telfs,t180101,t180501,tesex,t050101,t181201,t500101,t120303"
)


def article_line(title: str, text: str) -> str:
    return f"[<page><title>{title}</title><text>{text}</text></page>],"


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> None:
    """Write each table to Parquet with its rows in a deterministic random order."""
    for name, records in tables.items():
        shuffled = random.Random(0).sample(records, len(records))
        array = pa.array(shuffled, pa.struct(arrow_schema(SCHEMAS[name])))
        pq.write_table(pa.Table.from_struct_array(array), folder / f"{name}.parquet")


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "article_lines": _assign_ids(_article_lines(rng)),
        "documents": _assign_ids(
            [None, "", "the", "the\tand", "le le\nder", "que 😀 the", "The and"] * 3
        ),
        "embeddings": _embeddings(rng),
        "feed_pages": [
            (page_id, rng.choice("abBé"), page)
            for page_id, page in _assign_ids(_payloads(rng))
        ],
        "image_files": [
            (image_id, "same.png", data)
            for image_id, data in _assign_ids(_image_files())
        ],
        "moves": _moves(rng),
        "pixels": _pixels(rng),
        "points": _points(rng),
        "posting_lines": _assign_ids(_posting_lines(rng)),
        "postings": _postings(rng),
        "posts": _posts(rng),
        "signal_updates": _signal_updates(rng),
        "survey_lines": _assign_ids(_diary_lines(rng)),
        "word_list": _assign_ids([*WORDS, "", "", "tea ", *["tea"] * 8, "ab" * 40]),
        "fast_points": _points(rng),
    }


def _assign_ids(values: list) -> list[tuple]:
    """Pair values with non-contiguous IDs that start negative and exceed the 32-bit range."""
    return [((index - 3) * 10**9, value) for index, value in enumerate(values)]


def _random_phrase(rng: random.Random, words: list[str], max_words: int) -> str:
    return " ".join(rng.choices(words, k=rng.randrange(max_words + 1)))


def _article_lines(rng: random.Random) -> list[str]:
    tokens = [
        *LANGUAGES[:-2],
        *WORDS,
        "Java,",
        "java",
        "Java\tPHP",
        "C#\u00a0",
        "",
        "(",
        ")",
        "(a)",
        ")(",
        "[(",
    ]
    titles = [
        rng.choice(
            ["Tea Bar", _random_phrase(rng, WORDS, 3), _random_phrase(rng, WORDS, 2)]
        )
        for _ in range(240)
    ]
    full_line = article_line("😀 at", "Java </title><text> Groovy")
    edge_cases = [
        "",
        "Java",
        full_line,
        full_line[:40],
        full_line[:48],
        full_line[:47],
        full_line[5:],
        article_line("", ""),
    ]
    return [
        *(article_line(title, _random_phrase(rng, tokens, 14)) for title in titles),
        *edge_cases,
        article_line("ab" * 50, ""),
    ]


def _postings(rng: random.Random) -> list[tuple]:
    tags = [*LANGUAGES, None, "", " Java", "java", "COBOL"]
    scores = [-3, -2, -1, 0, 0, 1, 1, 2, 5, 9, 10, 11, 40, 110, 700]
    accepted_ids = [
        rng.choice([None, 1000, rng.randrange(1000, 2300)]) for _ in range(200)
    ]
    questions = [
        (i, 1, answer_id, None, rng.choice(scores), tags[i % 20])
        for i, answer_id in enumerate(accepted_ids)
    ]
    parents = enumerate(
        [rng.choice([1, rng.randrange(215), rng.randrange(180)]) for _ in range(1200)],
        1000,
    )
    answers = [
        (i, 2, None, parent_id, rng.choice(scores), rng.choice(tags))
        for i, parent_id in parents
    ]
    edge_cases = [
        (LONG_MAX, 1, -LONG_MAX, None, -INT_MAX - 1, "COBOL"),
        (-LONG_MAX, 2, None, LONG_MAX, INT_MAX, None),
        (-5, 2, None, LONG_MAX, INT_MAX - 1, None),
        (-6, 2, None, None, 4, None),
        (-7, 2, 3, 1000, 4, None),
        (-8, 5, 1001, 1, 9999, "Java"),
        (-9, 1, None, 1, 0, "Java"),
    ]
    return (
        questions
        + answers
        + edge_cases
        + questions[:9]
        + answers[:40]
        + [answers[0]] * 150
    )


def _posting_lines(rng: random.Random) -> list[str]:
    records = [
        (posting_type, posting_id, *rest)
        for posting_id, posting_type, *rest in _postings(rng)
    ]
    lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in records
    ]
    valid_edge_cases = [
        "1,0,,,3,Perl",
        "1,15,,,3,Perl",
        "2,1000,,2,333",
        "+1,0900,-0,,+07,Ruby,CSS",
        '1,901,,,0,"Perl,PHP"',
    ]
    malformed = [
        "",
        "1,2,3,4",
        "1,,,,0",
        "1,5,,, 0",
        "1,5,,,0.5",
        "1,5,x,,0",
        "1,5,,,٣",
        "1,5,,,0\n",
        "1,5,-,,0",
    ]
    out_of_range = [
        f"1,5,,,{INT_MAX + 1}",
        f"{INT_MAX + 1},5,,,0",
        f"2,5,,{LONG_MAX + 1},0",
        f"1,{LONG_MAX + 1},,,0",
    ]
    return lines + valid_edge_cases + malformed + out_of_range


def _diary_lines(rng: random.Random) -> list[str]:
    def build_line(case_id: int) -> str:
        minutes = [
            rng.choice(["0", "-1", "3", "45.5", "+90", "480.0"]) for _ in range(7)
        ]
        age = rng.choice([14, 15, 22, 22.5, 23, 55, 56])
        status = rng.randrange(-1, 6)
        sex = rng.choice("12")
        return ",".join(
            map(
                str,
                [
                    f"00{case_id % 90}",
                    age,
                    minutes[0],
                    status,
                    *minutes[1:3],
                    sex,
                    *minutes[3:],
                ],
            )
        )

    valid_line = build_line(1)
    invalid_numbers = [
        f"{valid_line.rpartition(',')[0]},{value}"
        for value in ("n/a", "1e2", ".5", "5.", "", " 1")
    ]
    malformed = [valid_line + ",0", valid_line + ",", valid_line[:12], *invalid_numbers]
    return [
        "",
        valid_line,
        "telfs,tesex,xteage",
        DIARY_HEADER,
        *map(build_line, range(150)),
        *malformed,
        DIARY_HEADER,
        valid_line,
    ]


def _post_texts(rng: random.Random, n: int) -> list[str]:
    words = [
        "iPhones",
        "ANDROID",
        "nexus",
        "bios",
        "😀",
        "\uffee",
        'say "hi"',
        "a\\b",
        "\r\n",
        "\u2028",
        "x" * 63,
    ]
    return [
        rng.choice(
            ["Galaxy", _random_phrase(rng, words, 4), _random_phrase(rng, words, 2)]
        )
        for _ in range(n)
    ]


def _posts(rng: random.Random) -> list[tuple]:
    texts = [
        *_post_texts(rng, 300),
        None,
        None,
        *("😀" * n for n in (125, 126, 140, 141)),
    ]
    accounts = ["relay_desk", "a", "a", "B", "é", "z"]
    counts = [None, -1, 0, 19, 20, 20, INT_MAX]
    posts = [
        (seq, rng.choice(accounts), text, rng.choice(counts))
        for seq, text in _assign_ids(texts)
    ]
    return [
        *posts,
        (-LONG_MAX - 1, "é", "Galaxy", None),
        (1, "relay_desk", None, 1),
        (2, "silent", None, 1),
    ]


def _payloads(rng: random.Random) -> list[str | None]:
    valid_counts = [51.0, 3.75, -3.75, "12", "-0.5", 1e2, 1e-9, INT_MAX + 0.5]
    counts = [*valid_counts * 3, "100+", "1e2", 1e30, INT_MAX + 1, None, True, []]

    def build_element(text: str):
        count_fields = rng.sample(
            ["retweets", "retweet_count", "Retweets"], rng.choice([1, 2, 2])
        )
        post = {
            "text": text,
            "user": {"text": "no"},
            **{name: rng.choice(counts) for name in count_fields},
        }
        return rng.choice(
            [post] * 20
            + [
                post | {"text": 5},
                post | {"text": None},
                json.dumps(post),
                [post],
                None,
            ]
        )

    pages = [
        json.dumps(
            [*map(build_element, _post_texts(rng, 6))], indent=rng.choice([None, 1])
        )
        for _ in range(50)
    ]
    valid_page = '[{"text": "ipad", "retweets": 1E2}]'
    non_arrays = [
        None,
        "",
        "null",
        valid_page[:-1],
        valid_page[1:-1],
        valid_page.replace('"', "'"),
        json.dumps(valid_page),
    ]
    with_trailing_data = [
        valid_page + "]",
        valid_page + valid_page,
        f"{valid_page},{valid_page}",
        f"{valid_page},1",
    ]
    return [
        *pages,
        valid_page,
        f" {valid_page}\n",
        "[]",
        *non_arrays,
        *with_trailing_data,
    ]


def _points(rng: random.Random) -> list[tuple]:
    def sample_position() -> tuple:
        gaussian_point = [rng.gauss(rng.randrange(3) * 4, 0.6) for _ in range(3)]
        return rng.choice([(1.0, 1.0, 1.0), gaussian_point, gaussian_point])

    outliers = [
        (-24.0, -24.0, 0.0),
        (40.0, 40.0, None),
        (40.0, 0.0, 1.0),
        (32.0, 39.0, 2.0),
        (-16.0, 40.0, 0.0),
    ] * 2
    non_finite = [(value, 1.0, 1.0) for value in NON_FINITE_VALUES] + [
        (1.0, 2.0, value) for value in NON_FINITE_VALUES
    ]
    weights = [*NON_FINITE_VALUES, -1.0, 0.0, *[1.0, 1.5, 30.0] * 3]
    velocities = [*NON_FINITE_VALUES, *[-2.0, 1.0, 900.0] * 4]
    return [
        (
            point_id,
            *position,
            rng.choice(weights),
            rng.choice(velocities),
            rng.choice(velocities),
        )
        for point_id, position in _assign_ids(
            [sample_position() for _ in range(600)] + outliers + non_finite
        )
    ]


def _embeddings(rng: random.Random) -> list[tuple]:
    vectors = [[rng.gauss(i % 5, 1) for _ in range(64)] for i in range(90)]
    invalid = [
        None,
        [],
        vectors[0][:63],
        vectors[0] + [0.0],
        *([value] + vectors[0][1:] for value in NON_FINITE_VALUES),
    ]
    labelled = [
        (vector_id, vector, rng.choice([None, 0, 0, 1, 2]))
        for vector_id, vector in _assign_ids(vectors * 2 + invalid)
    ]
    return [*labelled, (1, vectors[1], 99)]


def _image_files() -> list[bytes | None]:
    rng = np.random.default_rng(3)
    shapes = [(1, 1, 3), (1, 9, 4), (9, 1, 3), (12, 15, 4), (6, 140, 3)]
    colour_grid = np.stack(np.meshgrid(*[np.arange(16, 256, 32)] * 3), axis=-1).reshape(
        16, 32, 3
    )
    images = [
        *(rng.integers(0, 70, shape) for shape in shapes),
        np.full((5, 5, 4), 200),
        colour_grid,
    ]
    files = [png_files.encode(image) for image in images]
    return [*files, files[3], None, b"", b"not a picture", files[3][:-1], files[3][:60]]


def _pixels(rng: random.Random) -> list[tuple]:
    def sample_colour() -> int:
        return rng.choice([-(2**24), rng.randrange(-(2**31), 2**31) & ~0xC0C080])

    sparse_image = [
        (7, x, y, sample_colour())
        for x in range(110, 140)
        for y in range(-12, 12)
        if rng.random() < 0.8
    ]
    small_images = [
        (10**10 + i, x, y, sample_colour())
        for i in range(8)
        for x in range(1 + i)
        for y in range(1 + 2 * i)
    ]
    one_per_cell = [
        (8, i, 0, (i // 64 << 21) + (i // 8 % 8 << 13) + (i % 8 << 5) + 0x101010)
        for i in range(200)
    ]
    extreme_coords = [
        (9, 0, 0, -1),
        (9, 3, 3, 0),
        (9, INT_MAX, INT_MAX, -1),
        (9, INT_MAX - 2, INT_MAX - 3, 5),
    ]
    return sparse_image + small_images + one_per_cell + extreme_coords


def _signal_updates(rng: random.Random) -> list[tuple]:
    names = ["a", "b", "c", "A", "open", "close", "note", "height", "height", "height"]
    updates = []
    for seq in range(900):
        ts = datetime(2024, 3, 1) + timedelta(
            minutes=seq // 9 - rng.choice([0] * 8 + [3, 50])
        )
        reading = rng.choice(
            [*NON_FINITE_VALUES, 0.0, -0.0, 1.0, 1.0, 1.0, -2.5, *[float(seq**2)] * 3]
        )
        series_id = rng.choice([5, rng.randrange(30)])
        updates.append((seq * 10**8 - 10**9, series_id, ts, rng.choice(names), reading))
    return (
        updates
        + updates[::20]
        + [updates[400]] * 120
        + [(1, 99, datetime(2024, 3, 1), "note", None)]
    )


def _moves(rng: random.Random) -> list[tuple]:
    labels = ["Up", "Down", "Left", "Right", None]
    nodes = rng.choices(range(80), k=300)
    endpoints = [
        rng.choice([(3, node), (node, 3), (node, rng.randrange(80))]) for node in nodes
    ]
    random_edges = [
        (src, dst, rng.choice(labels), rng.choice(["o", "o", "o", "-", None, "O"]))
        for src, dst in endpoints
    ]
    start_edges = [
        (500, 1, "Up", "S"),
        (500, 600, None, "S"),
        (500, None, "Up", "S"),
        (1, 1, "Up", "o"),
    ]
    goal_edges = [
        (1, 3, None, "o"),
        (3, 100, "Up", "o"),
        (100, 101, None, "T"),
        (700, 701, "Up", "T"),
        (500, 40, "Up", "T"),
    ]
    return (
        random_edges
        + start_edges
        + goal_edges
        + [(600, None, "Up", "o"), (800, 600, "Up", "T")]
    )
