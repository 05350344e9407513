"""Small input tables for the tests. All rows, pages and malformed lines are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.schemas import OBSERVATION
from vitrine.shops import FEIRAZUL, LOJAVENTO, Shop
from vitrine.sources.dataset import TABLE_SCHEMAS

HOT_LINK = "https://www.feirazul.example/processador-vexor-y2610/p/FZ100?oferta=1"
LINKS = [
    f"{HOT_LINK}#posicao=3",
    f"{HOT_LINK}&ref=a&&busca=b,c&refil=1",
    "https://www.lojavento.example/processador-vexor-y2610/item/LV200?rastro",
    'https://www.lojavento.example/monitor-curvo-q4394/item/LV201?busca=tela+27"',
    "https://www.feirazul.example/monitor-curvo-q4394/p/FZ1001",
    "https://www.feirazul.example/MEMÓRIA-RÁPIDA-8GB/p/fz300",
    "https://www.feirazul.example/memória-rápida-8gb/p/FZ.*",
    "https://www.feirazul.example/fonte-\U0001f50c/p/FZ400",
    "https://www.feirazul.example/fonte-Ａ/p/FZ400",
    "https://outra.example.net/teclado?",
    " ",
]
RULES = [
    (7, "/p/FZ100", "Processador Vexor"),
    (3, "/p/FZ1001", "Monitor Curvo"),
    (9, "/item/LV200", "Processador Vexor"),
    (11, "monitor-curvo", "Monitor Curvo"),
    (12, "/p/FZ100", "Repetido"),
    (2, "/p/FZ.*", "Memória Rápida 8gb"),
    (20, "\U0001f50c", "Fonte"),
    (21, "(novo)+[2x]", "?!"),
]
INVALID_PRICES = [
    None,
    "",
    "abc",
    " 5.90",
    "5.90\n",
    "5.",
    ".5",
    "5.999",
    "1" * 10,
    "١٢",
    "1e3",
    "-5",
]
EDGE_CASE_PRICES = [
    "1249,90",
    "1.249.90",
    "1.249,90",
    "1.249",
    "0.00",
    "0",
    "999999999.99",
    "005.9",
]
INVALID_TIMESTAMPS = [
    ("07/05/2023", "10:00:00"),
    ("07-05-2023", "10:00:00"),
    ("2023-02-30", "10:00:00"),
    ("2023-5-7", "10:00:00"),
    ("0000-01-01", "10:00:00"),
    ("2023-11-05", "10:00"),
    ("2023-11-05", "24:00:00"),
    ("2023-11-05", "23:59:60"),
    ("2023-11-05", "10:00:00 "),
    ("--", "::"),
    ("", ""),
]
# DST transitions in New York make the first timestamp nonexistent and the second ambiguous.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 3, 1),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2023, 11, 24, 8),
]


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: list, schema: StructType | str = OBSERVATION
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def format_date_time(timestamp: datetime) -> tuple[str, str]:
    return timestamp.strftime("%Y-%m-%d"), timestamp.strftime("%H:%M:%S")


def get_shop(link: str) -> Shop:
    return LOJAVENTO if LOJAVENTO.domain in link else FEIRAZUL


def make_daily_observations(
    link: str, prices: list, first_id: int = 1, start: datetime = datetime(2024, 1, 1)
) -> list[tuple]:
    """Return one observation per price, on consecutive days from ``start``."""
    return [
        (
            first_id + n,
            get_shop(link).name,
            link,
            *format_date_time(start + timedelta(n)),
            str(price),
        )
        for n, price in enumerate(prices)
    ]


def make_price_html(shop: Shop, whole: str, cents: str | None) -> str:
    parts = [(" ".join(shop.whole), whole), (" ".join(shop.cents), cents)]
    return "".join(
        f'<b class="{classes}">{text}</b>'
        for classes, text in parts
        if text is not None
    )


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate small versions of all input tables with a hot link, duplicates, ties and bad data."""
    rng = random.Random(7)
    observations = _generate_observations(rng)
    return {
        "produtos": observations,
        "page_captures": _generate_pages(rng, observations),
        "crawler_lake": _generate_lake_lines(rng, observations, quoted=False),
        "browser_lake": _generate_lake_lines(rng, observations, quoted=True),
        "watchlist": [(f"{link}#x",) for link in LINKS[1:8] * 2]
        + [(HOT_LINK,), (" x",), ("",)],
        "redirect_hops": _generate_redirects(),
        "product_rules": RULES,
        "stored_snapshot": [
            (4, "Monitor Curvo", 1.0, "old", 1.0, 1.0, 1.0),
            (2, "Monitor Curvo", None, None, None, None, None),
            (9, "PROCESSADOR VEXOR", 2.0, "old", 2.0, 2.0, 2.0),
            (5, None, 3.0, "old", 3.0, 3.0, 3.0),
            (6, "Fonte", 99999.0, "old", 3.0, 3.0, 3.0),
        ],
    }


def _generate_observations(rng: random.Random) -> list[tuple]:
    start, records = datetime(2023, 9, 20), []
    for link, n_rows in [
        (HOT_LINK, 300),
        *((link, 60) for link in LINKS),
        ("", 2),
        ("once", 1),
    ]:
        # Half-hour steps produce ties, and gaps of exactly the run gap threshold, 1 day or 30 days.
        timestamps = [
            start + timedelta(minutes=30 * rng.randrange(9_200)) for _ in range(n_rows)
        ]
        if n_rows > 2:
            timestamps += [
                timestamps[0] + timedelta(days) for days in (1 / 48, 1, 3, 7, 30)
            ] + EDGE_CASE_TIMESTAMPS
        base_price = rng.randrange(20, 200) * 10
        for timestamp in sorted(timestamps):
            base_price = max(20, base_price + rng.choice([0] * 12 + [-20, -1, 1, 20]))
            price = base_price * rng.choice([1] * 14 + [0.95, 0.9, 0.9, 0.5, 0.1, 2])
            site = rng.choice([get_shop(link).name] * 12 + [None, "", "Lojavento"])
            records.append(
                (
                    site,
                    link,
                    *format_date_time(timestamp),
                    f"{price:.{rng.choice([2, 1])}f}",
                )
            )
    hot_timestamp = format_date_time(datetime(2024, 3, 2, 12))
    records += [
        ("Feirazul", HOT_LINK, *hot_timestamp, f"{rng.randrange(90, 99)}")
        for _ in range(250)
    ]
    for price in INVALID_PRICES + EDGE_CASE_PRICES:
        records.append((*rng.choice(records)[:4], price))
    records += [
        ("Feirazul", rng.choice(LINKS), *invalid, "7.00")
        for invalid in INVALID_TIMESTAMPS * 2
    ]
    records.append(("Feirazul", "never priced", *hot_timestamp, None))
    records_by_arrival = sorted(
        records, key=lambda row: row[2:4] if rng.random() < 0.9 else ("9", "")
    )
    rows = [(2**54 + 1_001 * n, *record) for n, record in enumerate(records_by_arrival)]
    rng.shuffle(rows)
    return rows


def _generate_pages(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    pages = []
    for index, (_, _, link, date_str, time_str, _) in enumerate(observations[:240]):
        shop = get_shop(link)
        hidden_price = make_price_html(shop, "1", "11")
        whole = rng.choice(["1.249", "95", "95", " \t249\xa0", "", "Consulte", "."])
        cents = rng.choice(["90", "00", "", None])
        fragments = [
            f'<div class="preco">{make_price_html(shop, whole, cents)}</div>',
            f"<s class='antes x'>{make_price_html(shop, rng.choice(['96', '1.500']), None)}</s>",
            f'<p class="estoque">{rng.choice(["Esgotado", " Esgotado ", "3 peças", " "])}</p>',
            f'<h1 class="titulo">{rng.choice(["Memória", "MEMORIA"])} &amp; <b>x</b></h1>',
            '<span class="vendedor">por</span><a href="/" class=\'nome\n vendedor\'>Loja</a>',
            f"<!-- {hidden_price} --><SCRIPT>{hidden_price}</SCRIPT><style>{hidden_price}</style>",
            f'<b data-class="{shop.whole[0]}">2</b><b class="{shop.whole[0]}-old">3</b>',
        ]
        html = "".join(rng.sample(fragments, rng.choice([7, 7, 5])))
        html = rng.choice([html] * 9 + [None, "", html[: html.rfind("</")]])
        has_timestamp = (
            date_str,
            time_str,
        ) not in INVALID_TIMESTAMPS and rng.random() < 0.95
        fetched_at = (
            datetime.fromisoformat(f"{date_str} {time_str}.{index % 4 * 25}")
            if has_timestamp
            else None
        )
        if has_timestamp and index % 3 == 0:
            fetched_at += timedelta(days=20)
        pages.append((rng.randrange(10**9) * 1_000 + index, link, html, fetched_at))
    return pages


def _generate_lake_lines(
    rng: random.Random, observations: list[tuple], quoted: bool
) -> list[tuple]:
    def format_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue() if quoted else ",".join(fields)

    lines = []
    for _, site, link, date_str, time_str, price in rng.sample(observations, 150):
        time_str = rng.choice([time_str, "11:11:11"])
        price = rng.choice([(price or "").strip("\n")] * 6 + EDGE_CASE_PRICES)
        lines.append(format_csv_line([site or "", link, date_str, time_str, price]))
    lines += [
        "",
        " ",
        "site,link,data,hora,valor",
        '"site","link","data","hora","valor"',
        ",,,,",
        "A,,2024-01-01,10:00:00,1",
        "A,cut,2024-01-01,10:00:00",
        'A,cut,2024-01-01,10:00:00,"12,5',
        'A,cut,2024-01-01,10:00:00,"12""',
        'A,"tail"ed,2024-01-01,10:00:00,"1"2',
        'A, "blank first",2024-01-01,10:00:00,3',
        '"","a ""b"", c\\",2024-01-01,10:00:00,"4"',
        "#A,hash,2024-01-01,10:00:00,5,",
        lines[0] + lines[1],
    ] * 2
    rng.shuffle(lines)
    files = ["a.csv", "a.csv.1", "B é%.csv", "a/b=c.csv"]
    return [(rng.choice(files), 10_000 - 7 * n, text) for n, text in enumerate(lines)]


def _generate_redirects() -> list[tuple]:
    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 1, 1, 0, 0, 0, 1)
    chain = [*(f"https://ir.example.org/{n * 37 % 101}" for n in range(21)), LINKS[0]]
    return [
        *((a, b, earlier) for a, b in pairwise(chain)),
        *((f"short/{n}", LINKS[2], earlier) for n in range(30)),
        *(
            (a, b, earlier)
            for a, b in pairwise(["into", "loop 1", "loop 2", "loop 3", "loop 1"])
        ),
        (LINKS[2], chain[3], earlier),
        (LINKS[2], LINKS[4], later),
        (LINKS[2], None, datetime(2024, 2, 1)),
        ("tie", LINKS[7], earlier),
        ("tie", LINKS[8], earlier),
        ("tie", LINKS[8], earlier),
        ("self", "self", earlier),
        ("nowhere", None, earlier),
    ]
