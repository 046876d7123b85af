"""Edge-case rows for a small test warehouse. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
from random import Random

from tests import samples
from tests.samples import CATALOG, oid

# Month, week and report-window boundaries. January and July intentionally have no rows.
DAYS = """2019-12-30 2019-12-31 2020-02-28 2020-02-29 2020-03-01 2020-04-30 2020-05-01 2020-05-02 2020-05-31
    2020-06-01 2020-08-31 2020-09-01 2020-09-20 2020-09-21 2020-09-30 2020-10-01 2020-10-02 2020-10-03
    2020-10-18 2020-10-19 2020-10-20 2020-10-31 2020-11-01 2020-11-09 2020-11-17 2020-11-18""".split()
TIMES = [
    "00:00:00",
    "00:04:59.999",
    "00:30:00",
    "01:00:00.001",
    "23:40:00",
    "23:59:59.999",
]
ARRIVALS = [
    None,
    "",
    "soon",
    "2020-10-5",
    "2020-11-1 ",
    " 2020-10-02",
    "2020-10-15 a/b=%",
    "2020-11-02",
    "2020-10",
]

DRIVERS = [
    *CATALOG.driver_names(),
    None,
    "",
    "ACME-JAVA",
    "acme-java|scala|x",
    "nodéjs",
    "x" * 3000,
]
VERSIONS = [
    "1.9.0",
    "1.10.0",
    "v2.0.1",
    "2.00.01-rc1",
    "3.0.0",
    "4.1.2",
    "018.4.1",
    "019.2",
    "",
    None,
    "\n1.2.3",
]
APPLICATIONS = [
    None,
    None,
    "",
    " ",
    "shop",
    "acmedump",
    "my-acmedump",
    "hosted|acmedump",
    "acmesh 1 editor",
    "acmesql",
]
APPLICATIONS += ["acmesql\n", "Acme Viewer", "ACME tool", "café", "café", "🙂" * 700]
PLATFORMS = [
    None,
    "",
    " ",
    "/",
    "a||b||",
    "Java/Vendor/11.0.7",
    "Java/Vendor",
    "Java//1.8|Scala/2.12.6",
    "x|y|z|1|2.2",
]
PLATFORMS += [
    "CPython 3.8.0.final.10|Web 5.1|x",
    "CPython 3.7.3.candidate.1|",
    "Node.js v8.1.3, LE",
    "go1.12 gccgo",
]
PLATFORMS += [
    "mongoid-6.3.0, 2.5.1, linux",
    "mongoid",
    "Perl v5.18.2 x86",
    ".NET Core 4.6 (a b )",
    "1\rMono 5.1 \nX y",
]
PLATFORMS += ["🙂Mono  Kit 2.1", "word " * 4000 + "9.9"]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice
    gids = [oid(0xA0 + i) for i in range(24)]
    org_ids = [oid(0x100 + i) for i in range(14)]

    def random_ts_and_gid() -> tuple[str | None, str | None]:
        """Sample a timestamp and project ID. One hot key gets a third of the rows; the rest have staggered starts."""
        idx = 0 if rng.random() < 0.33 else rng.randrange(len(gids))
        ts = f"{choice(DAYS[idx:] if idx % 4 < 3 else DAYS[idx : idx + 4])} {choice(TIMES)}"
        return choice([ts] * 40 + [None]), choice(
            [gids[idx]] * 30 + [None, gids[idx].upper()]
        )

    def random_client(gid: str | None) -> dict:
        rare_app = f"app-{int(gid or '0', 16) // 3}"
        return {
            "d": choice(DRIVERS + [samples.KAFKA, samples.JAVA] * 4),
            "dv": choice(VERSIONS),
            "os": choice(["Linux", "linux", None]),
            "osa": choice(["x64", "", None]),
            "osv": choice(["3T 10", "5.4", None]),
            "a": choice([*APPLICATIONS, rare_app]),
            "p": choice(PLATFORMS),
        }

    handshakes = []
    batches = []
    lines = [
        None,
        "",
        "not json",
        "[1]",
        "null",
        '{"_id":{}}',
        '{"a":{"b":[[1.5,true]]}}',
    ]
    for _ in range(1500):
        ts, gid = random_ts_and_gid()
        processed_date = choice([ts and ts[:10]] * 4 + [choice(DAYS), choice(ARRIVALS)])
        server_version = choice(["4.2.8", "4.4.", "4.4", "3.6.1", " 4.0.1", None])
        handshakes += [
            samples.handshake(
                ts, gid, **random_client(gid), sv=server_version, arrived=processed_date
            )
        ] * choice([1, 1, 1, 3])
    handshakes += [
        samples.handshake("2020-03-01", gid) for gid in ("", "xyz", gids[1] + "\n")
    ]

    for i in range(200):
        ts, gid = random_ts_and_gid()
        ts = (
            ts
            if ts is None or ts > "2020-09"
            else f"{choice(DAYS[10:])} {choice(TIMES)}"
        )
        clients = [random_client(gid) for _ in range(choice([0, 1, 2, 3]))] * choice(
            [1, 1, 20]
        )
        entries = [samples.entry(**fields) for fields in clients] + choice(
            [[], [], [None, {"raw": None}]]
        )
        batches.append(samples.batch(ts, choice([entries] * 9 + [None]), gid, oid(i)))
        handshakes += [
            samples.handshake(ts, gid, **fields) for fields in clients[:4]
        ] * choice([0, 1, 1, 2])
        export_ts = choice(
            [ts and ts.replace(" ", "T") + choice(["Z", "+02:00"])] * 9 + ["yesterday"]
        )
        document = {
            "_id": {"$oid": oid(i // 2)},
            "rt": {"$date": export_ts},
            "gid": {"$oid": gid},
            "entries": entries,
        }
        lines.append(json.dumps(document)[: choice([None] * 9 + [60])])

    projects = [
        samples.project(gid, org_ids[idx // 2]) for idx, gid in enumerate(gids[:20])
    ]
    projects += [
        samples.project(
            choice([*gids[1:23], None]),
            choice([*org_ids[:13], None]),
            choice([False, True, None]),
        )
        for _ in range(20)
    ]
    projects += [*projects[:3], samples.project(gids[22], None)]
    billing = [
        samples.charge(
            choice([*DAYS[idx + 5 :], None]),
            org_id,
            choice([10, 0.01, 250.5, 0, -10, None]),
            sku,
        )
        for idx, org_id in enumerate([*org_ids[3:], None])
        for sku in rng.choices(
            ["NDS_ENTITLEMENTS", "nds_entitlements", "COMPUTE", None], k=choice([3, 25])
        )
    ]
    clusters = [
        samples.snapshot(
            choice([*DAYS[10:], None]),
            choice([*"abcdefgh", None]),
            choice([True, True, False, None]),
            choice(
                ["M10", "M10", "M30", "M200", "M0010", "m10", "M10\n", "M12345", None]
            ),
            week=choice([39, 40, None]),
            group_id=choice([*gids[:6], None]),
        )
        for _ in range(300)
    ]
    rng.shuffle(lines)
    dump_lines = [{"line_no": 3 * i, "line": line} for i, line in enumerate(lines)]
    tables = {
        "handshakes": handshakes,
        "batches": batches,
        "dump_lines": dump_lines,
        "projects": projects,
        "billing": billing,
        "clusters": clusters,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
