"""Generators for small edge-case tables. All text, including the corrupt data, is synthetic."""

from __future__ import annotations

import bz2
import gzip
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from lexitally.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_LONG_WORD = "m" + "abcdefghij" * 12
TOKENS = [
    *["of"] * 24,
    *"map Map MAP map, (map) .map note Never quiz Quiz pear the the and zebra 42 -- kilo".split(),
    *"mountain mountains fountain mauntain Mountain mountain, moumtains nountain mop maps".split(),
    *[
        'm"x',
        "m\\y",
        "m'z",
        "m\x01",
        "ma\x0bmb",
        "mc\xa0md",
        "p\u2028q",
        "o\x85",
        "\ufeffmark",
    ],
    *["mé", "me\u0301", "ñu", "Öl", "ｍa", "m～", "m😀", "😀m", "mountai😀"],
    *["İl", "\u212ailo", "mΟΣ", "mİ"],
    *[_LONG_WORD, _LONG_WORD[:48] + _LONG_WORD[49:], _LONG_WORD[:-1] + "x"],
]
_SEPARATORS = [" "] * 12 + ["  ", "\t", "\f", "\r", "\n", "\r\n", " \t "]
_SOURCES = ["news", "news", "News", "wiki", "", None]


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on 2025-03-01."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(**offset)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet and return the directory; omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_line(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([None, "", " \t ", "of of of", "map note", "note"])
    tokens = rng.choices(TOKENS, k=rng.choice([1, 2, 3, 5, 8, 20]))
    parts = [rng.choice(["", " "])] + [
        token + rng.choice(_SEPARATORS) for token in tokens
    ]
    return "".join(parts)[: rng.choice([None, -1])]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    lines = _generate_text_lines(rng)
    runs, run_lines = _generate_stored_runs(rng)
    return {
        "text_lines": lines,
        "text_files": _generate_text_files(rng),
        "raw_files": _generate_raw_files(rng),
        "line_feed": generate_edge_case_feed(rng),
        "line_edits": _generate_line_edits(rng, lines),
        "shard_tallies": [
            (
                rng.randrange(4),
                rng.choice([None, "", " map", "m\tx", *TOKENS[20:40]]),
                rng.choice([None, 0, -5, 1, 1, 7, 2**31 - 1]),
            )
            for _ in range(200)
        ],
        "stored_runs": runs,
        "stored_lines": run_lines,
        "letter_sets": [
            *[
                ("standard", "mnopq"),
                ("../a b+c%20*", "qm"),
                ("", "ik"),
                ("_signs", "(-4😀ñö"),
            ],
            *[
                ("twice", "mm"),
                ("capital", "mN"),
                ("spaced", "m n"),
                ("empty", ""),
                ("null", None),
            ],
        ],
        "word_lists": [
            *(("stop", entry) for entry in ["OF", "OF", " note", "MÉ", "", None]),
            *(
                ("watch", entry)
                for entry in ["of", "of", "the", "m😀", "no", "of of", "", None]
            ),
            *(
                ("lexicon", entry)
                for entry in ["mop", "mop", "mip", "Map", "ma", "m p", "", None]
            ),
            *(
                ("lexicon", entry)
                for entry in ["mountai😀", "fountain", "notes", _LONG_WORD]
            ),
        ],
        "saved_searches": list(
            enumerate(
                [
                    "of",
                    "of of",
                    "of of",
                    " map\tnote ",
                    "note of map",
                    "absent of",
                    "",
                    None,
                ]
            )
        ),
        "documents": [
            (n, generate_edge_case_line(rng), rng.choice(_SOURCES)) for n in range(60)
        ],
        "conversations": [(n // 3, generate_edge_case_line(rng)) for n in range(30)],
    }


def generate_edge_case_feed(rng: Random) -> list[tuple]:
    """Generate messages with coarse timestamps, so that many tie or fall exactly on a boundary."""
    messages = []
    for message_id in range(240):
        event_time = timestamp_at(
            days=rng.choice([0, 0, 1, 7, 8, 9]), minutes=15 * rng.randrange(-8, 16)
        )
        delay = timedelta(
            seconds=rng.choice([-120, 0, 5, 5, 3600, 3600.000001, 400_000])
        )
        messages.append(
            (
                message_id,
                rng.choice([1, 1, 1, 2, 3, None]),
                rng.choice(_SOURCES),
                event_time if rng.random() < 0.9 else None,
                event_time + delay,
                rng.choice(
                    [generate_edge_case_line(rng), f"novel{rng.randrange(30)} of"]
                ),
            )
        )
    return _add_duplicates(rng, messages)


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 20
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_text_lines(rng: Random) -> list[tuple]:
    file_ids = [1] * 12 + [-3, 2**40, *range(2, 24)]
    offsets = [
        *range(0, 400, 10),
        *range(2**20 - 2, 2**20 + 2),
        *range(2**33, 2**33 + 40),
    ]
    keys = sorted({(rng.choice(file_ids), rng.choice(offsets)) for _ in range(260)})
    fixed_rows = [(24, 0, None), (25, 0, "zebra"), (26, 0, "private private")]
    return (
        _add_duplicates(rng, [(*key, generate_edge_case_line(rng)) for key in keys])
        + fixed_rows
    )


def _generate_text_files(rng: Random) -> list[tuple]:
    folders = ["/a/", "/a/b/", "/a//b/", "/A/", "a/b/", "", "/é\n/"]
    random_rows = [
        (
            file_id,
            rng.choice(folders) + rng.choice([f"{file_id}.txt", ""]),
            rng.choice(_SOURCES),
            timestamp_at(days=rng.randrange(12), microseconds=rng.choice([-1, 0])),
            rng.choice([None, None, "law", "Law", "food"]),
        )
        for file_id in [-3, 1, *range(4, 24)]
    ]
    return [
        *random_rows,
        (24, "/silent/24.txt", "silent", timestamp_at(days=20), None),
        (25, "/silent/25.txt", "silent", timestamp_at(days=20), "wordless"),
        (26, "/a/26.txt", "apart", timestamp_at(days=1), None),
        (99, "/unread/99.txt", "unread", timestamp_at(days=30), None),
    ]


def _generate_raw_files(rng: Random) -> list[tuple]:
    def generate_text(newline: str) -> bytes:
        return newline.join(
            generate_edge_case_line(rng) or "" for _ in range(12)
        ).encode()

    shared_content = generate_text("\n")
    contents = {
        "plain.txt": shared_content,
        "a copy+%20 [1].txt": shared_content,
        "endings.log": b"ma\r\nmb\rmc\n\nmd\r\r\n",
        "marked.txt": b"\xef\xbb\xbfmap \xef\xbb\xbfmap\n" + generate_text("\r"),
        "only a mark.txt": b"\xef\xbb\xbf",
        "latin-é.txt": b"m\xff m\xfe \xffm caf\xe9 m\xe2\x82\nm\xe2",
        "two.txt.gz": gzip.compress(b"\xef\xbb\xbfmap no")
        + gzip.compress(b"te\r" + generate_text("\r\n")),
        "two.log.bz2": bz2.compress(generate_text("\n"))
        + bz2.compress(generate_text("\n")),
        "app 12:30.log": b"mcolon",
        "app 12:31.log.gz": gzip.compress(b"mcolon"),
        "b.txt._COPYING_": b"mcopying",
        **{
            f"plain.{extension}": b"mplain"
            for extension in ("GZ", "BZ2", "gzip", "deflate", "zst")
        },
        "padded.txt.gz": gzip.compress(b"mpadded") + bytes(9),
        "empty.txt": b"",
        "empty.txt.gz": b"",
        "empty.txt.bz2": b"",
        "nothing.txt.bz2": bz2.compress(b""),
        "_notes=1.txt": b"map\n",
        ".upload.txt.gz": gzip.compress(shared_content)[:40],
        ".upload.txt.bz2": bz2.compress(shared_content)[:-3],
    }
    return [
        (name, timestamp_at(days=n % 5 * 5), data)
        for n, (name, data) in enumerate(contents.items())
    ]


def _generate_line_edits(rng: Random, lines: list[tuple]) -> list[tuple]:
    keys = [line[:2] for line in rng.sample(lines, 30)] + [(26, 0), (500, 0), (500, 7)]
    operations = ["put", "put", "put", "delete", "delete", "PUT", "move", None]
    timestamps = [timestamp_at(hours=hour) for hour in range(3)]
    edits = [
        (
            n,
            *rng.choice(keys),
            rng.choice(timestamps),
            rng.choice(operations),
            generate_edge_case_line(rng),
        )
        for n in range(100)
    ]
    return _add_duplicates(
        rng, [*edits, (100, 26, 0, timestamp_at(hours=9), "delete", "meaningless")]
    )


def _generate_stored_runs(rng: Random) -> tuple[list[tuple], list[tuple]]:
    malformed = [
        None,
        "",
        "word\tcount",
        "map 1",
        "map\t0",
        "map\t01",
        "map\t-1",
        "map\t1\r",
    ]
    malformed += [
        "map\t1\n",
        "map\t1\t1",
        "\t3",
        "map\t" + "9" * 19,
        "map\t١",
        "zebra\t1",
        "m x\t1",
    ]
    statuses = [0, 0, 0, 1, None]
    runs = [
        (
            n,
            rng.choice("aaaAb"),
            timestamp_at(hours=rng.randrange(3)),
            rng.choice(statuses),
        )
        for n in range(24)
    ]
    runs += [(n, "rerun", timestamp_at(hours=0), 0) for n in (30, 31, 32, 33)]
    rerun_lines = ["Map\t2", "map\t" + "9" * 18]
    lines = [(n, 0, *line) for n in (32, 33) for line in enumerate(rerun_lines)]
    for run_id in [*range(20), 77]:
        for file_no in range(5):
            for line_no in rng.sample([*range(8), 2**14, 2**15, 2**15 + 1, 2**33], k=6):
                line = f"{rng.choice(TOKENS[20:])}\t{rng.choice([1, 2, 2**31])}"
                line = rng.choice([line, line, rng.choice(malformed)])
                lines.append((run_id, file_no, line_no, line))
    return runs, lines
