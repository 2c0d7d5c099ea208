"""Small input tables that cover edge cases.

All posts, pages and messages here, including the deliberately corrupted ones, are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trendmood.sources.tables import SCHEMAS

# 30 seconds before midnight UTC, on the weekend when US daylight saving time starts.
_START_EPOCH_SECONDS = int(datetime(2024, 3, 9, 23, 59, 30, tzinfo=UTC).timestamp())
_SECONDS_PER_DAY = 86400

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_TITLES = ["甲", "甲", "甲", "乙", " 乙 ", "Rain", "rain", "", 'q"u\\o,te😀', "￮", "𠀀"]
_POSITIVE_WORDS = ["好", "开心", "今天", "good", "GREAT", "不坏", "été"]
_NEGATIVE_WORDS = ["坏", "难过", "不好", "bad", "Awful", "不，开心", "下雨"]
_NEUTRAL_TOKENS = [
    "天气",
    "研究生命",
    "的",
    "了",
    "the",
    "a1",
    "x_y",
    "，",
    "。",
    "！",
    " ",
    "不",
    "哈哈哈",
    "😀",
    "鱻",
]
_HASHTAGS = ["#晴#", "#雨#", "#风#", "#Rain#", "#rain#", "# #", "#𠀀#", "#￮#"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \u3000\x1f",
    "。！？",
    "12 😀 _",
    "不",
    "不 不 好",
    "不不不好 决不好 好不",
    "不的 不the",
    "a{%x%}b{%y%}c {%%} {%open",
    "x@y.example z hi@小明，很好",
    "a @u\nb @v\rw c @end\n",
    "@ 好 @",
    "【快讯】下雨【】好【a b】【\n】",
    "好\u200b坏\xa0好\x85坏\x1c好",
    "İstanbul ΟΔΟΣ.ΣΑΣ STRAẞE Ｇｏｏｄ été 𠀀𠀁好 ²Ⅷ 𝟘a a𝟘",
    "good。 bad！。\n好？ \u200b ",
    "#晴##晴# ##雨# #a\nb# #风",
    "研究生命起源哈哈哈哈哈东西南北",
    "好 开心 " * 3000,
    "坏难过" * 3000,
]


def micros_at(seconds: float) -> int:
    """Return the epoch timestamp in microseconds, ``seconds`` after the start of the synthetic data."""
    return _START_EPOCH_SECONDS * 1_000_000 + round(seconds * 1_000_000)


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for table, rows in tables.items():
        write_table(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def make_message(title, score, twice: bool = True) -> bytes:
    payload = json.dumps(
        {"title": title, "time": "1999-01-01 00:00:00", "sentiment_score": score}
    )
    return (json.dumps(payload) if twice else payload).encode()


def make_board_page(*cells: str) -> str:
    rows = "".join(
        f"<tr><td>1</td><td>{cell}</td><td><span>new</span></td></tr>\n"
        for cell in cells
    )
    decoy = "<script>s='<div id=\"pl_top_realtimehot\"><table>';if(1<2){}</script><!-- <table><tbody> -->"
    header = "<thead><tr><td></td><td><a>Topic</a></td></tr></thead>"
    table = f"<table>{header}<tbody><tr><td>x</td></tr>{rows}</tbody></table>"
    return f"<!DOCTYPE html><body>{decoy}<ul><li>a<li>b</ul><div id=pl_top_realtimehot>{table}</div></body>"


def make_board_entry(title: str, heat: str = "100") -> str:
    return f'<a href="/find?a=1&amp;b=2" target=_blank>{escape(title)}</a> <span>{heat}</span>'


def make_card(
    preview: str | None, full_text: str | None = None, after: str = ""
) -> str:
    texts = {"feed_list_content": preview, "feed_list_content_full": full_text}
    body = "".join(
        f'<p class="txt" node-type="{node_type}">{text}</p>'
        for node_type, text in texts.items()
        if text is not None
    )
    content = f'<div class="card"><div class="card-feed"><div class="content">{body}{after}</div></div></div>'
    return f"<DIV CLASS='wide card-wrap' action-type=feed_list_item>{content}</DIV>"


def make_search_page(*cards: str) -> str:
    decoys = '<div class="m-main-nav"></div><!-- <div class="m-main"> -->'
    results = f'<div class="m-con-l">{"".join(cards)}<div class="card-wrap"><p class="txt">ad</p></div></div>'
    return f'{decoys}<div class="m-main"><div><div class="m-wrap">{results}<div>{make_card("side")}</div></div></div></div>'


def make_search_url(title: str) -> str:
    return f"https://s.board.example/find?q=%23{title}%23&Refer=top"


def _generate_text(rng: random.Random, label: int) -> str:
    label_words = {0: _NEGATIVE_WORDS, 1: _POSITIVE_WORDS}.get(label, [])
    return "".join(
        rng.choices(
            label_words * 2 + _POSITIVE_WORDS + _NEGATIVE_WORDS + _NEUTRAL_TOKENS,
            k=rng.randint(1, 9),
        )
    )


def _lines(rng: random.Random, count: int, edge_case_lines: list[str]) -> list[tuple]:
    labels = rng.choices([0, 1, 2], [10, 12, 2], k=count)
    lines = [
        f"{rng.randint(1, 20)},{label},{_generate_text(rng, label)}" for label in labels
    ]
    return list(enumerate(lines + lines[:3] + edge_case_lines, start=-7))


def _generate_posts(rng: random.Random) -> list[tuple]:
    texts = [
        _generate_text(rng, rng.randint(0, 1))
        + "".join(rng.sample(_HASHTAGS, rng.choice([0, 0, 1, 1, 2])))
        for _ in range(90)
    ]
    tag_chain_texts = [
        f"#链{n:02}##链{n + 1:02}#{extra_tag}"
        for n in range(12)
        for extra_tag in ("", f"#独{n}#")
    ]
    many_tag_texts = [
        "".join(f"#w{n}#" for n in range(start, 140 + start)) for start in (0, 8)
    ]
    many_tag_texts += ["#w0##w1#", "#w2##w20##w147#", "#w30##w31#"]
    texts += (
        texts[:5] * 4
        + tag_chain_texts
        + many_tag_texts
        + ["#晴##一对##另一#"] * 2
        + EDGE_CASE_TEXTS
    )
    texts += [f"{n}乌拉圭的今天鲲鹏不鲲鹏 乌 拉\u200b圭" for n in range(5)] + [
        "魑魅魍魉"
    ] * 6
    return [
        (
            post_id,
            rng.choice([*_TITLES, None]),
            micros_at(
                rng.choice(
                    [
                        0,
                        29.999999,
                        30,
                        630,
                        9000,
                        _SECONDS_PER_DAY,
                        3 * _SECONDS_PER_DAY,
                    ]
                )
            ),
            text,
        )
        for post_id, text in enumerate(texts, start=-3)
    ]


def _generate_board_pages(rng: random.Random) -> list[tuple]:
    edge_case_cells = [
        "<a>Ad</a><span></span>",
        "<a data-ad=1>Ad</a>",
        '<a href="/x"><img src="t.png"></a><span>5</span>',
        "<a><em>new</em>nested<i></i>rest</a><span><i>7</i></span>",
        "<a></a><a href>second<!-- c -->part</a><span></span><span> </span>",
        make_board_entry("甲", "剧集 12 34"),
        make_board_entry("a&b", "1234567890123"),
    ]
    pages = [
        make_board_page(make_board_entry("甲", "0"), *edge_case_cells),
        None,
        "<form><p>log in</form>",
        make_board_page(),
        "",
    ]
    pages.append(
        make_board_page(
            make_board_entry("乙"), make_board_entry("甲", "0"), make_board_entry("cut")
        ).partition("cut</a>")[0]
    )
    pages += [
        make_board_page(
            *(
                make_board_entry(t, str(rng.randint(0, 999)))
                for t in rng.sample(_TITLES, 5)
            )
        )
        for _ in range(12)
    ]
    fetch_offsets = [
        0,
        600,
        600,
        1200,
        1200,
        1800,
        *(rng.choice([0, 25, 600, 1800, 5400, _SECONDS_PER_DAY]) for _ in range(12)),
    ]
    return [
        (n, rng.choice([1, 1, 2]), micros_at(s), "board", 200, html)
        for n, (s, html) in enumerate(zip(fetch_offsets, pages))
    ]


def _generate_search_pages(rng: random.Random, board_pages: list[tuple]) -> list[tuple]:
    quoted_post = '<div class="card-comment"><p class="txt" node-type="feed_list_content_full">坏</p></div>'
    edge_case_cards = [
        make_card(
            "\n 好&hellip;<a>展开</a>",
            "go<b>od</b> &amp;<br/> 开心<img alt='[a>b]'>&#x597d;&nbsp;",
        ),
        make_card("好", ""),
        make_card(None, "坏"),
        make_card(" "),
        make_card("好 1 < 2", after=quoted_post),
        '<div class="card-wrap" action-type="feed_list_item"><div class="card">removed</div></div>',
    ]
    edge_case_pages = [
        None,
        "<p>log in",
        make_search_page(),
        make_search_page(make_card(None)),
        make_search_page(make_card("好|坏")).partition("|")[0],
    ]
    fetches = [
        (0, 0, "甲", make_search_page(*edge_case_cards)),
        (0, 600, "a&b", make_search_page(*edge_case_cards)),
        (99, 5, "甲", None),
    ]
    for snapshot_id, _, fetched_at, *_ in board_pages[1:]:
        for title in rng.choices(_TITLES, k=9):
            html = make_search_page(
                *(
                    make_card(escape(_generate_text(rng, rng.randint(0, 1))))
                    for _ in range(rng.randint(1, 3))
                )
            )
            seconds = (fetched_at - micros_at(0)) / 1e6 + rng.choice(
                [-1, 0, 2, 2, 14.5, 600, 600.000001]
            )
            fetches.append(
                (snapshot_id, seconds, title, rng.choice([html] * 15 + edge_case_pages))
            )
    return [
        (n, pass_id, micros_at(s), make_search_url(title), 200, html)
        for n, (pass_id, s, title, html) in enumerate(fetches)
    ]


def _generate_score_records(rng: random.Random) -> list[tuple]:
    edge_case_titles = [
        None,
        7,
        -7,
        10**30,
        10**50,
        1.0,
        True,
        [],
        {"title": "x"},
        "null",
        "1.5",
    ]
    edge_case_scores = [
        None,
        "0.25",
        " 1e-3 ",
        "+.5",
        "",
        "NaN",
        "0,5",
        "1d",
        "0x1p0",
        float("nan"),
        True,
        [0.5],
        -1,
        1e-320,
    ]
    edge_case_payloads = [
        "{}",
        ' {"title": "a", "title": "b", "sentiment_score": null, "sentiment_score": 1} ',
        '{"Title": "a", "meta": {"title": "inner", "sentiment_score": 0}}',
        '{"sentiment_score": 1e999}',
        '{"title": "cut", "sentiment_score": ',
        "{'title': 'single'}",
        "{} trailing",
        "{},{}",
        "{}]",
        "[{}]",
        "null",
        "7",
        "",
        json.dumps("{}"),
    ]
    values = [make_message(title, 0.615) for title in edge_case_titles] + [
        make_message("乙", score) for score in edge_case_scores
    ]
    values += [
        encoded.encode()
        for payload in edge_case_payloads
        for encoded in (payload, json.dumps(payload))
    ]
    values += [
        None,
        b"\xff\xfe",
        b'{"title": "\xff"}',
        make_message("甲", 0.1) + b"x",
        make_message("甲", -0.001, twice=False),
    ]
    events = [(rng.choice([0, 9.999999, 10, 30]), value) for value in values]

    for start in (
        0,
        95,
        700,
        3600,
        9000,
        _SECONDS_PER_DAY,
        12 * _SECONDS_PER_DAY,
        40 * _SECONDS_PER_DAY,
    ):
        for title in rng.sample(_TITLES, 4):
            max_score, count = rng.choice([0.4, 1.0]), rng.randint(1, 14)
            events += [
                (
                    start + rng.uniform(0, 45),
                    make_message(title, max_score * rng.random()),
                )
                for _ in range(count)
            ]
    events += [
        (seconds, make_message("edge", 0.2))
        for seconds in (1000, 1060, 1120.000001, 1121, 1121)
    ]
    events += [
        (2000, make_message(f"tie{n}", 0.3 if n % 2 else 0.1 + 0.2)) for n in range(60)
    ]
    events += [(41 * _SECONDS_PER_DAY, b"the newest record is invalid")]
    delays = [0, 0, 0, 0.5, 10, 31, 700, _SECONDS_PER_DAY]
    rows = [
        (n, b'"ff"', value, micros_at(s), micros_at(int(s + 1 + rng.choice(delays))))
        for n, (s, value) in enumerate(events)
    ]
    return rows + rng.sample(rows, 40)


def _generate_result_files() -> list[tuple]:
    def make_csv_line(title, score, start="2024, 2, 20, 9, 4, 30"):
        return f'0,"Row(start=datetime.datetime({start}), end=datetime.datetime(2024, 3, 10, 2, 30))",{title},{score}'

    header = ",window,title,avg(sentiment_score)"
    scores = [
        0.615,
        0.125,
        0.5,
        0.5,
        0.999,
        -0.001,
        "",
        "",
        "1e-05",
        "-0.0",
        0,
        1234.5,
        '"0.75"',
    ]
    titles = [
        "NA",
        "007",
        "乙",
        "",
        '"a,""b"""',
        " x ",
        "null",
        "None",
        "back\\",
        "b",
        "a",
        "$1",
        '""',
    ]
    valid_lines = [make_csv_line(title, score) for title, score in zip(titles, scores)]
    invalid_lines = [
        make_csv_line("a", "nan"),
        make_csv_line("a,b", 1),
        make_csv_line('"a', 1),
        "",
        "junk",
        make_csv_line("a", "1 "),
    ]
    invalid_timestamps = [
        "2023, 2, 29, 0, 0",
        "2024, 1, 1, 24, 0",
        "2024, 1, 1, 0, 0, 60",
        "2024, 1, 1",
        "0, 1, 1, 0, 0",
    ]
    invalid_lines += [make_csv_line("a", 1, start) for start in invalid_timestamps]
    files = [None, "", header, header + "\n", "\n".join([header, *valid_lines[:2]])]
    files += [
        newline.join([header, *valid_lines, *invalid_lines, valid_lines[0], ""])
        for newline in ("\n", "\r\n")
    ]
    return [(n, micros_at(0), text) for n, text in enumerate(files)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    words = "今天 天气 开心 难过 下雨 研究 研究生 生命 起源 哈哈 决不 东西 南北 东西南 不 好 坏 的 天".split()
    lexicon = [(word, 10) for word in words] + [
        ("北", 10),
        ("好", 5),
        ("好", 5),
        ("不好", 0),
        ("不坏", None),
    ]
    lexicon += [("了", -4), ("T恤", 3), ("good", 2), ("，", 2)]
    stopword_lines = [
        "的",
        " 了\t",
        "\u3000the\xa0",
        "the",
        "",
        " ",
        "GREAT",
        "不",
        "a b",
        "\u200b",
        "\x1f，",
    ]
    edge_case_lines = [
        "",
        "1",
        "1,1",
        "1,,x",
        "1,1.0,x",
        "1,x,y",
        "1,１,x",
        "1,2147483648,x",
        "1,1\x1f,x",
        ",1,",
    ]
    edge_case_lines += [
        "1, +1\u3000,好",
        '"1,01,"好,坏",',
        "1,-0,坏",
        "1,000000000001,好",
    ]
    edge_case_lines += [
        f"9,{n % 2},{text}" for n, text in enumerate(EDGE_CASE_TEXTS[1:-2])
    ]
    pretrained = [
        ("好", 1, 9),
        ("好", 2, None),
        ("坏", 8, -3),
        ("good", 0, 4),
        ("GREAT", 1, 2),
        ("great", 9, 0),
    ]
    pretrained += [
        (" 不", 5, 1),
        ("😀", 0, 7),
        ("@", 3, 1),
        ("的", None, None),
        ("不好", 50, 0),
    ]
    board_pages = _generate_board_pages(rng)
    return {
        "lexicon": lexicon,
        "stopword_lines": list(enumerate(stopword_lines)),
        "train_lines": _lines(rng, 70, [*edge_case_lines, "1,5,😀"]),
        "test_lines": _lines(
            rng,
            30,
            [
                *edge_case_lines,
                "1,-2147483648,好",
                f"1,1,{EDGE_CASE_TEXTS[-2]}",
                f"1,0,{EDGE_CASE_TEXTS[-1]}",
            ],
        ),
        "posts": _generate_posts(rng),
        "board_pages": board_pages,
        "search_pages": _generate_search_pages(rng, board_pages),
        "score_records": _generate_score_records(rng),
        "result_files": _generate_result_files(),
        "pretrained_words": [
            (entry_id, *entry) for entry_id, entry in enumerate(pretrained)
        ],
    }
