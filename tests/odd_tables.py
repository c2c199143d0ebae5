"""Small synthetic versions of every table, with far more data quality issues than real input.

Values are sampled from short lists to produce duplicate keys, ties and combinations of edge cases.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import append_table_file
from tickertalk.sources.posts import SANITIZED_COLUMNS
from tickertalk.sources.tweets import HEADER

# The date range includes the spring DST transition in the test session's time zone.
FIRST_DAY = date(2015, 2, 1)
DAYS = 90
FIRST_SECOND = 1_422_748_800
NAN, INF = float("nan"), float("inf")

WORDS = [
    "buy",
    "Buy",
    "sell",
    "the",
    "The",
    "good",
    "BAD",
    "both",
    "é",
    "É",
    "🚀",
    "ｃ",
    "a\N{NO-BREAK SPACE}b",
    "n/a",
    "null",
]
EDGE_CASE_WORDS = [
    "",
    "...",
    "so,",
    '"hi"',
    "\\",
    "x\ty",
    "http:// A.example/1",
    "HTTPS://b.example:80",
    "http://http://c.d",
]
TAGS = [
    "#coin",
    "#Coin",
    "##coin",
    "#good",
    "#BAD",
    "#both",
    "#a-b_1",
    "#café",
    "#good#bad",
    "no#tag",
    "#",
    "#\N{KELVIN SIGN}",
]
NAMES = ["ann", "Ann", "bo", "bo ", "", "é", "🚀", "ｚ", "cy", "di"]
SUBREDDITS = ["coin", "coin", "Coin", "economy", "altcoins", "other", ""]
URLS = [
    None,
    "",
    "/r/x",
    "http://",
    "https://WWW.A.example:8/x",
    "HTTP://b.example x",
    " http://a.example",
    "ftp://f",
]
COUNTS = [None, 0, 0, 1, 1, 2, -3, 2**40]


def build(data_dir: Path) -> str:
    """Write each table to `data_dir` as two Parquet files."""
    generator = _TableGenerator(random.Random(7))
    tables = {
        "tweets": generator.fetches(generator.tweet, "tweet_id", 400),
        "forum_posts": generator.fetches(generator.post, "post_id", 120),
        "forum_comments": generator.fetches(generator.comment, "comment_id", 400),
        "price_quotes": generator.quotes(),
        "coin_closes": generator.closes(),
        "tweet_lines": _make_line_records(
            [generator.tweet_line() for _ in range(400)], HEADER
        ),
        "dated_lines": _make_line_records(
            [generator.dated_line() for _ in range(300)], "no date"
        ),
        "post_records": [
            {
                "file_name": row["file_name"],
                "record_no": row["line_no"],
                "record_text": row["line"],
            }
            for row in _make_line_records(
                [generator.post_record() for _ in range(200)],
                ",".join(SANITIZED_COLUMNS),
            )
        ],
        "forum_threads": [
            {"line_id": line_id, "line": generator.thread()} for line_id in range(80)
        ],
        "price_files": [generator.download(file_id) for file_id in range(40)],
        "index_lines": [
            row
            for series in ("i1", "i2", "coin", "")
            for row in generator.index_file(series)
        ],
        "lookup_lines": generator.lookups(),
    }
    for table_name, rows in tables.items():
        generator.random.shuffle(rows)
        append_table_file(data_dir, table_name, rows[: len(rows) // 3])
        append_table_file(data_dir, table_name, rows[len(rows) // 3 :])
    return str(data_dir)


def _make_line_records(texts: list[str], header: str) -> list[dict]:
    files = {
        "a/one.csv": [header, *texts[::2], header],
        "a/b/two.csv": [header, *texts[1::2], *texts[:9]],
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


class _TableGenerator:
    def __init__(self, source: random.Random):
        self.random = source
        self.pick = source.choice

    def mostly(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.08 else default

    def day(self) -> date:
        return FIRST_DAY + timedelta(self.random.randrange(DAYS))

    def day_text(self, day: date) -> str:
        return self.mostly(
            str(day), "2015-02-30", "2015-3-04", "2015/03/04", " 2015-03-04", ""
        )

    def time(self) -> datetime:
        timestamp = datetime.combine(self.day(), datetime.min.time()) + timedelta(
            minutes=self.pick([0, 150, 720, 1439])
        )
        return self.mostly(
            timestamp,
            datetime(2015, 3, 8, 2, 30),
            timestamp + timedelta(microseconds=1),
        )

    def second(self) -> int:
        epoch_seconds = (
            FIRST_SECOND
            + 86_400 * self.pick([0, 1, 27, 35, 60])
            + self.pick([-1, 0, 1800, 3600, 3601, 5402, 9000])
        )
        return self.mostly(
            epoch_seconds,
            -1,
            1_420_070_399,
            1_420_070_400,
            1_421_280_000,
            1_421_280_001,
            1_492_537_581,
        )

    def text(self) -> str:
        words = [
            self.pick(self.pick([WORDS, WORDS, WORDS, TAGS, TAGS, EDGE_CASE_WORDS]))
            for _ in range(self.pick([0, 3, 14]))
        ]
        return self.mostly(" ".join(words), " ", "  a  ", "N/A")

    def fetches(self, row_factory, key_column: str, count: int) -> list[dict]:
        rows = [{**row_factory(), "fetched_at": self.time()} for _ in range(count)]
        unique_rows = list(
            {(row[key_column], row["fetched_at"]): row for row in rows}.values()
        )
        return unique_rows + unique_rows[:10] + unique_rows[:1] * (count // 2)

    def tweet(self) -> dict:
        return {
            "tweet_id": 2**62 + self.random.randrange(250),
            "username": self.pick(NAMES),
            "posted_at": self.pick(
                [self.mostly(self.time(), None, datetime(2010, 12, 31, 23, 59))] * 5
                + [datetime(2015, 2, 9)]
            ),
            "retweets": self.pick(COUNTS),
            "favorites": self.pick(COUNTS),
            "text": self.mostly(self.text(), None, "#good\n#bad\x0b#both\r\n#coin"),
            "mentions": self.pick(
                [None, "N/A", "@ANN @bo", "@cy@di", "@", "@new @new"]
            ),
            "source_file": self.pick(["s/1.csv", "S/1.csv", "", "a=b%"]),
        }

    def votes(self) -> dict:
        return {name: self.mostly(1, *COUNTS) for name in ("ups", "downs")} | {
            "score": self.pick(COUNTS)
        }

    def post(self) -> dict:
        return {
            "post_id": f"{self.random.randrange(30):x}",
            "title": self.mostly(self.text(), None),
            "author": self.mostly(self.pick(NAMES), None),
            "text": self.mostly(self.text(), None, ' "a"\r\nb\\\r '),
            "created": self.second(),
            "url": self.pick(URLS),
            "num_comments": self.mostly(1, *COUNTS),
            "sub": self.pick(SUBREDDITS),
            **self.votes(),
        }

    def comment(self) -> dict:
        comment_id = self.random.randrange(200)
        parent_id = self.mostly(
            f"t1_{comment_id - self.pick([1, 1, 2, 5]):x}",
            f"t1_{comment_id:x}",
            f"t1_{comment_id + 1:x}",
            "t2_1",
            "",
        )
        return {
            **self.post(),
            "comment_id": f"{comment_id:x}",
            "post_id": f"{self.pick([0, self.random.randrange(35)]):x}",
            "parent_id": self.pick(
                [parent_id] * 7 + [f"t3_{self.random.randrange(35):x}"]
            ),
            "author": self.mostly(
                self.pick(
                    [*NAMES, f"u{comment_id // 4}"] + [f"u{comment_id // 9}"] * 20
                ),
                None,
            ),
        }

    def price(self, default: float) -> float | None:
        return self.mostly(default, None, NAN, INF, -INF, 0.0, -2.0)

    def quotes(self) -> list[dict]:
        prices = {
            (series, self.time()): self.price(
                self.pick([100.0, 105.0, 105.5, 90.0, 110.0])
            )
            for series, size in {"coin": 260, "Coin": 70, "": 26, "one": 1}.items()
            for _ in range(size)
        }
        for day_offset in range(70):
            quoted_at = datetime(2015, 2, 1, 12) + timedelta(day_offset)
            prices |= {
                ("flat", quoted_at): 0.1,
                ("rising", quoted_at): 1.0 + day_offset,
                ("unpriced", quoted_at): None,
            }
            prices |= {
                (f"of {size}", quoted_at): day_offset % 4 + 1.0
                for size in (25, 26)
                if day_offset < size
            }
        rows = [
            {"series": series, "quoted_at": quoted_at, "price": price}
            for (series, quoted_at), price in prices.items()
        ]
        return rows + rows[:20] + rows[:1] * 200

    def closes(self) -> list[dict]:
        days = [
            FIRST_DAY + timedelta(day_offset)
            for day_offset in range(DAYS)
            if day_offset not in (11, 40)
        ]
        return [
            {
                "close_day": day,
                "price": self.price(self.pick([10.0, 11.5, 9.0, 10.25])) or 0.0,
            }
            for day in days
        ]

    def record(self, fields: list) -> str:
        """Serialize `fields` as a CSV record, occasionally corrupting it on purpose."""
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.mostly(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ).writerow(fields)
        line = buffer.getvalue().removesuffix("\r\n")
        return self.mostly(
            line,
            "",
            line[: len(line) // 2],
            f"{line},",
            f'"{line}',
            f'{line}"',
            f'""x{line}',
            "a,b,c,d,,,",
        )

    def integer(self) -> str:
        return self.mostly(
            self.pick(["0", "7", "-2", "007"]),
            "",
            "N/A",
            "1.2K",
            "+1",
            " 1",
            "1.0",
            str(2**63),
            "٣",
        )

    def tweet_line(self) -> str:
        edge_case_timestamps = [
            "",
            "N/A",
            "2015-02-30T00:00:00Z",
            "2015-03-01T25:00:00Z",
            "2015-03-01 00:00:00",
            "2018-01-01T00:00:00Z",
        ]
        posted_at = self.mostly(
            f"{self.time():%Y-%m-%dT%H:%M:%SZ}", *edge_case_timestamps
        )
        fields = [
            self.pick(NAMES),
            posted_at,
            self.integer(),
            self.integer(),
            self.text(),
            "N/A",
            "",
            "#good #bad",
        ]
        return self.record(
            [
                *fields,
                self.mostly(str(2**63 - 1), "1.00E+16", ""),
                self.pick(["p", "", "\\"]),
            ]
        )

    def post_record(self) -> str:
        created = self.mostly(
            f"{self.time():%Y/%m/%d %H:%M:%S}",
            "2015/3/4 5:6:7",
            "2015/02/30 00:00:00",
            "",
            "1420070400",
        )
        leading_fields = [
            "id",
            self.text(),
            self.pick(NAMES),
            'a,\r\n"b"',
            created,
            "",
            self.integer(),
            self.integer(),
            self.integer(),
        ]
        return self.record(
            [
                *leading_fields,
                "u",
                self.pick(["a.b", "A.b", ""]),
                "",
                "",
                "x",
                self.integer(),
                "",
                "False",
                "coin",
            ]
        )

    def dated_line(self) -> str:
        return self.day_text(self.day()) + self.mostly(" ", "\t", "") + self.text()

    def replies(self, depth: int) -> list | None:
        def make_reply() -> dict | None:
            comment = {
                "id": self.mostly(f"c{self.random.randrange(40)}", None),
                "body": self.mostly(self.text(), None),
            }
            metadata = {
                "parent_id": "t1_x",
                "created": self.second() + 0.5,
                "likes": self.pick([None, True, False]),
            }
            return self.mostly(
                {
                    **comment,
                    **metadata,
                    **self.votes(),
                    "replies": self.replies(depth - 1),
                },
                None,
                7,
                comment,
            )

        return self.mostly(
            [make_reply() for _ in range(self.pick([0, 1, 2]) if depth else 0)], None
        )

    def thread(self) -> str:
        post = self.post()
        post |= {
            "id": self.mostly(self.pick("abcd"), None),
            "selftext": post["text"],
            "comments": self.replies(5),
        }
        post |= {
            "created": self.mostly(post["created"] + self.pick([0, 0.9]), None, "soon"),
            "gilded": self.pick([1, "x"]),
        }
        line = json.dumps(post, ensure_ascii=self.pick([True, False]))
        return self.mostly(
            line, "", line[:-1], f"{line}}}", f"[{line}]", line + line, '{"error": 503}'
        )

    def download(self, file_id: int) -> dict:
        asset = self.mostly(self.pick(["coin", "gold"]), "silver")
        days = [self.day_text(self.day()) for _ in range(self.pick([0, 9, 40]))]
        entries = [
            (day, self.mostly(self.pick([1, 2.5, 1e-7, 0, -4.0, 7.25]), None, "N/A"))
            for day in days
        ]
        rows = [
            self.mostly([day, 1, 2, 3, 4, 5, price], [day], [], None, 3)
            for day, price in entries
        ]
        payload = (
            {"dataset": {"data": rows}} if asset == "gold" else {"bpi": dict(entries)}
        )
        body = json.dumps(payload, indent=self.pick([None, 1]))
        return {
            "file_id": file_id,
            "market": self.pick(["central", "central", "Central", ""]),
            "asset": asset,
            "fetched_at": datetime(2015, 3, 8, 2, 30, 0, self.pick([0, 1, 2])),
            "body": self.pick(
                [body] * 16 + [None, body[:-1], f"{body} x", '{"error": {}}']
            ),
        }

    def index_file(self, series: str) -> list[dict]:
        values = [
            self.mostly(
                self.pick(["10", "10.5", "9.25"]),
                "",
                "N/A",
                "0",
                "-1",
                "1e3",
                "1.",
                "1,000",
            )
            for _ in range(90)
        ]
        lines = [
            self.record([self.day_text(self.day()), 1, 2, 3, "4,000", 5, 6, value])
            for value in values
        ]
        return [
            {"series": series, "bourse": f"b{series}", "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        ]

    def lookups(self) -> list[dict]:
        lookup_lists = {
            "positive": [";coin", "", "GOOD", "good", "both", " coin", "É"],
            "negative": ["; comment", "bad", "Both", "a-b_1", "sell"],
            "stop": ["the", "the", "So,", ".", "null"],
            "rise_days": [self.day_text(self.day()) for _ in range(40)],
            "fall_days": [self.day_text(self.day()) for _ in range(40)],
            "panel_1": ["bi1", "bi1", "b", "nowhere"],
            "panel_ a=/2": ["bi1", "Bi2"],
            "panelX": ["bcoin"],
        }
        return [
            {"list_name": list_name, "line_no": line_no, "line": line}
            for list_name, lines in lookup_lists.items()
            for line_no, line in enumerate(lines, 1)
        ]
