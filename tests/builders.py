"""Builders for small test input tables. All names, prices, pages and responses are synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import at, append_input_file


def quote(ticker, call_at, price=10.0, **overrides) -> dict:
    """Build a valid raw quote whose ``loaded_at`` defaults to ``call_at``."""
    return {
        "ticker_symbol": ticker,
        "call_at": at(call_at),
        "loaded_at": at(call_at),
        "price": price,
        "stock_name": f"{ticker} Ltd",
        "sector": "Mills",
        "industry": "Flour",
        "hq_location": "Austin, Texas",
        "total_vol": "1K",
    } | overrides


def cap(ticker, market_cap, call_at="2026-01-02 10:00") -> tuple:
    return ticker, market_cap, at(call_at)


def member_row(*cells) -> str:
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def list_page(*tickers, name="Some Ltd") -> str:
    rows = "".join(
        member_row(ticker, name, "Mills", "Flour", "Austin, Texas")
        for ticker in tickers
    )
    return f'<table class="wikitable sortable"><tr><th>Code</th></tr>{rows}</table>'


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write all input tables, using low-cardinality values to force nulls, ties and duplicates."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def write_table(name, num_rows, make_row):
        rows = [make_row(index) for index in range(num_rows)]
        has_unique_key = name in ("list_pages", "firms", "link_lines", "tenders")
        append_input_file(data_dir, name, rows if has_unique_key else rows + rows[::5])

    tickers = ["A", "A", "A", "a", "A ", "AB", "AC", "B.C", "É", "𝐀", "", "LONE"]
    days = [
        "2024-12-30",
        "2025-01-01",
        "2025-03-09",
        "2025-06-30",
        "2025-11-18",
        "2025-12-11",
    ]
    days += [
        "2025-12-17",
        "2025-12-18",
        "2025-12-21",
        "2025-12-29",
        "2025-12-30",
        "2026-01-02",
    ]
    times = [
        "00:00",
        "02:30",
        "09:29:59",
        "09:45",
        "12:14:59",
        "16:00",
        "16:30",
        "23:45",
    ]
    malformed_bodies = [
        None,
        "",
        "[]",
        "{}",
        '{"price": 1',
        '{"price": "1", "total_vol": 5, "marketCap": "9"}',
    ]

    def random_quote(_):
        call_at = f"{pick(*days)} {pick(*times)}"
        return quote(
            pick(*tickers),
            call_at,
            pick(None, 0.0, 0.005, 200.0, 200.1, 199.9, 12.34, 1000.05),
            loaded_at=at(call_at) + timedelta(hours=pick(0, 0, 0, 24, 200)),
            stock_name=pick("One", "One", "One", "Two", None),
            sector=pick("Mills", "mills", None),
            hq_location=pick(
                None, "", "Oslo", "Oslo, Norway", "A, Ohio, B", ", Guam", "B, "
            ),
            total_vol=pick(None, "", "K", "1.0005K", "1.001K", "2M", "0K", "3B", "7k"),
        )

    def random_poll_time():
        return at(
            f"2026-01-0{pick(2, 6, 7)} {pick('09:30:00.7', '09:30:00.7', '16:29:59', '16:30')}"
        )

    def random_page(index):
        html = list_page(
            *rng.choices(tickers, k=rng.randint(0, 9)), name=pick("X", "X &amp; Y")
        )
        return (
            index,
            random_poll_time(),
            pick("first", "second"),
            pick(html, html, html, None, "<p>"),
        )

    def random_response(**fields):
        return pick(json.dumps(fields), json.dumps(fields), pick(*malformed_bodies))

    def random_firm_id():
        return pick(
            None, 2**40, rng.randint(-5, 25), rng.randint(-5, 25), rng.randint(-5, 60)
        )

    def random_address():
        return pick(
            None, "", " a@x.example", "A@x.example", "B <b@x.example >", "<>", "<c"
        )

    def random_addresses():
        return pick(None, [], [random_address(), random_address(), random_address()])

    def random_coordinate():
        return pick(None, 0.5, *(rng.randint(-3, 9) / 16 for _ in range(6)))

    write_table("raw_quotes", 500, random_quote)
    write_table(
        "market_caps",
        16,
        lambda _: cap(pick(*tickers[:-1], "IDLE"), pick(None, 1e9, 5e9, 4e9)),
    )
    write_table("list_pages", 24, random_page)
    write_table(
        "quote_replies",
        300,
        lambda _: (
            rng.randint(0, 26),
            pick(*tickers),
            random_poll_time(),
            random_response(
                price=pick(1, 200.5, None), total_vol="1K", change_point=-0.5
            ),
        ),
    )
    write_table(
        "cap_replies",
        60,
        lambda _: (
            pick(*tickers, "B-C"),
            random_poll_time(),
            random_response(marketCap=pick(10**9, 3e9, None)),
        ),
    )
    write_table(
        "firms",
        56,
        lambda index: (
            index - 3,
            None,
            pick("Mills", "mills", "𝐀", "￮", None),
            pick("supported", "unsupported", "pending", None),
            random_coordinate(),
            random_coordinate(),
        ),
    )
    write_table(
        "firm_links",
        260,
        lambda _: (
            random_firm_id(),
            random_firm_id(),
            pick("owns", "lends", "allies", None),
            pick(None, -0.0, 0.5, 0.75),
        ),
    )
    write_table(
        "link_lines",
        40,
        lambda index: (
            "f",
            index,
            pick(None, *("".join(rng.choices("abA :\t#\r", k=6)),) * 5),
        ),
    )
    write_table(
        "holdings",
        90,
        lambda _: (pick(1, rng.randint(1, 20)), random_firm_id(), pick(None, 5)),
    )
    write_table(
        "tenders",
        200,
        lambda index: (
            index,
            pick(None, at("2025-01-01").date()),
            pick(None, 1, 2, random_firm_id()),
            pick(None, 1, 2, random_firm_id()),
            pick(None, "B97", "b97", "B97 "),
            pick(None, "1-0", "0-1", "1/2-1/2", "1", " 1-0", ""),
        ),
    )
    write_table(
        "desk_mail",
        40,
        lambda index: (
            index,
            None,
            random_address(),
            *(random_addresses() for _ in range(4)),
            pick(None, "Hi"),
        ),
    )
