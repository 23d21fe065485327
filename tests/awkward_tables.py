"""Generate small random tables with many edge cases. All names and numbers are synthetic."""

import uuid
from datetime import datetime, timedelta
from random import Random

from callsweep.sources.schemas import DEFAULT_LAYOUT
from tests.support import ONE_MICROSECOND, days_ago, to_epoch_seconds

_VALID_DOMAIN_NAMES = [
    "alder.example",
    "birch.example",
    "cedar.example",
    "dune.example",
    "all",
] + [f"tenant-{i}.test" for i in range(24)]
_EDGE_CASE_DOMAIN_NAMES = [
    None,
    None,
    "",
    "birch.example",
    "Alder.example",
    "cedar.example ",
    "a_b",
    "電話",
]
_DIRECTORIES = [
    None,
    "",
    "rec",
    "/etc",
    "/var/lib/switch/../x",
    "/var/lib/switch/a/",
    "//twice",
]
_FILE_NAMES = [
    None,
    "",
    ".",
    "..",
    "a|b.wav",
    "end.wav ",
    "tab\t.wav",
    "*.wav",
    "é📞.mp3",
    "x\n",
]
_TEXTS = [
    None,
    "",
    "NULL",
    "\\N",
    " pad ",
    'a|"b"\\',
    "two\r\nlines\n",
    "\\174",
    "受付 📞",
    "Ann",
]
_CALLERS = [None, "", "anonymous", *(f"+99900{i}" for i in range(60))]
_RAW_DAYS_ARGS = [
    None,
    "",
    "090",
    " 7\t",
    "-1",
    "1.5",
    "٩٠",
    "90\n",
    "9" * 20,
    "2147483647",
    "800000",
]
_RAW_TENANT_LIST_ARGS = [
    None,
    "",
    "all\n",
    "ALL",
    "a.example b",
    "dune.example,",
    "nobody.test",
    "a_b",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables."""
    rng = _RandomValueGenerator(seed)
    legs = _generate_legs(rng)
    recordings = [_generate_recording(rng, leg) for leg in legs[::2]]
    fax_paths = [None, "", " ", *(f"/var/lib/switch/fax/{i}.tif" for i in range(25))]
    fax_files = [
        (
            rng.uuid(),
            rng.tenant(),
            rng.time(),
            rng.choice(fax_paths),
            "rx",
            rng.caller(),
        )
        for _ in range(80)
    ]
    fax_logs = [
        (
            rng.uuid(),
            rng.tenant(),
            rng.time(),
            rng.choice([*fax_paths, "/else"]),
            rng.flag(),
        )
        for _ in range(100)
    ]
    referenced_paths = {
        f"{row[3]}/{row[4]}" for row in legs + recordings if None not in row[3:5]
    }
    paths = sorted(
        referenced_paths | {*fax_paths[1:], "/var/lib/switch/orphan.wav", "bare"}
    )
    media_files = [
        (path, rng.size(), rng.time()) for path in paths if rng.random() < 0.85
    ]
    return {
        "domains": rng.domains,
        "retention_policies": _generate_policies(rng),
        "purge_requests": [
            _generate_request(rng, request_id) for request_id in range(-5, 250)
        ],
        "xml_cdr": rng.with_copies(legs),
        "call_recordings": recordings,
        "fax_files": fax_files,
        "fax_logs": rng.with_copies(fax_logs),
        "media_files": rng.with_copies(media_files),
        "log_files": rng.with_copies(_generate_log_files(rng)),
        **_generate_voicemail_tables(rng),
    }


class _RandomValueGenerator(Random):
    """Generates random column values, including nulls, boundary values and tenant skew."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.domains = [
            (self.uuid(), name, self.flag())
            for name in _VALID_DOMAIN_NAMES + _EDGE_CASE_DOMAIN_NAMES
        ]

    def mostly(self, typical: object, edge_cases: list, share: float = 0.75) -> object:
        return typical if self.random() < share else self.choice(edge_cases)

    def uuid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128)))

    def flag(self) -> bool | None:
        return self.choice([True, True, False, None])

    def size(self) -> int | None:
        return self.mostly(self.randrange(1, 5000), [None, 0, 1])

    def caller(self) -> str | None:
        return self.choice(_CALLERS)

    def tenant(self) -> str | None:
        random_tenant = self.mostly(
            self.choice(self.domains)[0], [None, "gone"], share=0.9
        )
        return self.mostly(
            random_tenant, [self.domains[0][0], self.domains[5][0]], share=0.6
        )

    def time(self) -> datetime | None:
        cutoff = days_ago(self.choice([0, 85, 89, 90, 107, 180, 365]))
        near_cutoff = [
            cutoff + ONE_MICROSECOND * micros for micros in (-1, 0, 1, 1_000_000)
        ]
        shifted = [
            cutoff + timedelta(minutes=minutes) for minutes in (-60, -30, 30, 60)
        ]
        extremes = [
            None,
            datetime(1970, 1, 1),
            datetime(1969, 12, 31, 23),
            datetime(2035, 1, 1),
        ]
        pacific_dst_gap = datetime(2024, 3, 10, 2, 30)
        typical = days_ago(self.uniform(0, 400))
        return self.mostly(
            typical,
            [*near_cutoff, *near_cutoff, *shifted, *extremes, pacific_dst_gap],
            share=0.5,
        )

    def names(self) -> str:
        domain_names = self.choices(
            _VALID_DOMAIN_NAMES, k=self.choice([1, 1, 2, 4, 30])
        )
        return self.choice([",", ", ", " ,\t", "\v,\r"]).join(domain_names)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        return self.sample(with_duplicates, len(with_duplicates))


def _generate_policies(rng: _RandomValueGenerator) -> list[tuple]:
    random_policies = [
        (
            policy_id,
            rng.choice(["daily", "proposed"]),
            rng.mostly(rng.choice([30, 90, 180, 365]), [None, -1, 0, 2**31 - 1]),
            rng.mostly("include", [None, "Include", "exclude"], share=0.9),
            rng.mostly(
                rng.names()[:60], [*_RAW_TENANT_LIST_ARGS, "dune.example,\nall"]
            ),
        )
        for policy_id in range(30)
    ]
    return [
        *random_policies,
        (30, "daily", 200, "exclude", "alder.example, tenant-1.test"),
        (31, "proposed", 300, "all", "not a list"),
        (32, "broken", None, "all", None),
    ]


def _generate_request(rng: _RandomValueGenerator, request_id: int) -> tuple:
    days = rng.mostly(
        str(rng.choice([0, 0, 1, 90, rng.randrange(300)])), _RAW_DAYS_ARGS, 0.85
    )
    domains, exclude = rng.choice(
        [(rng.names(), None), (rng.names(), None), (" all", rng.names()), ("all", None)]
    )
    edge_case_lists = [
        *_RAW_TENANT_LIST_ARGS,
        "all",
        "x.test, dune.example, y.test, x.test",
    ]
    raw_args = [
        rng.mostly(argument, edge_case_lists, share=0.85)
        for argument in (domains, exclude)
    ]
    return request_id, rng.time(), days, *raw_args


def _generate_legs(rng: _RandomValueGenerator) -> list[tuple]:
    keys = [*(rng.uuid() for _ in range(400)), "", "Z", "é", "📞", "￮"]
    parents = {
        key: rng.mostly(None, [rng.choice(keys), "lost", key], share=0.5)
        for key in keys
    }
    parents |= {keys[i]: keys[i + 1] for i in range(10, 30)}
    parents |= {keys[40 + i]: keys[40 + (i + 1) % 7] for i in range(7)}
    legs = []
    for key in keys:
        start = rng.time()
        delay_days = rng.choice([0, 0.001, 1, rng.uniform(-5, 200)])
        insert_date = rng.mostly(
            start and start + timedelta(days=delay_days), [None, rng.time()]
        )
        directory = rng.mostly(f"/var/lib/switch/rec/{rng.randrange(3)}", _DIRECTORIES)
        file_name = rng.mostly(f"{rng.randrange(90)}.wav", _FILE_NAMES)
        direction = rng.choice(["inbound", "outbound", None])
        billed_seconds = rng.choice([None, -5, 0, 60, 2**31 - 1])
        details = (
            direction,
            rng.choice(_TEXTS),
            rng.caller(),
            billed_seconds,
            parents[key],
            None,
        )
        legs.append(
            (key, rng.tenant(), start, directory, file_name, *details, insert_date)
        )
    return legs


def _generate_recording(rng: _RandomValueGenerator, leg: tuple) -> tuple:
    alternatives = (rng.uuid(), rng.tenant(), rng.time(), None, "OTHER.WAV")
    values = (
        rng.mostly(leg_value, [alternative], share=0.85)
        for leg_value, alternative in zip(leg, alternatives)
    )
    return *values, rng.choice([None, 0, 5, 60])


def _generate_voicemail_tables(rng: _RandomValueGenerator) -> dict[str, list[tuple]]:
    tenant_names = {key: name for key, name, _ in rng.domains}
    mailbox_numbers = {
        rng.uuid(): rng.choice(["100", "100", "007", "desk", None]) for _ in range(12)
    }
    messages, file_sizes = [], {}
    for key in [
        *(rng.uuid() for _ in range(150)),
        "",
        "a",
        "aa",
        "m.%_*",
        "📞",
        "x" * 80,
    ]:
        mailbox = rng.choice([*mailbox_numbers, None, "gone"])
        tenant = rng.tenant()
        created_at = rng.time()
        created_epoch = rng.mostly(
            created_at and to_epoch_seconds(created_at),
            [0, -1, 1_700_000_000_000],
            share=0.9,
        )
        status = rng.choice([None, "", "saved", "SaVeD", "saved ", "ſaved"])
        messages.append((key, mailbox, tenant, created_epoch, rng.caller(), 10, status))
        mailbox_dir = f"{DEFAULT_LAYOUT.voicemail_root}/{tenant_names.get(tenant)}/{mailbox_numbers.get(mailbox)}"
        other_key = rng.choice(messages)[0]
        edge_case_names = [
            f".{key}",
            key.upper(),
            f"{key}{key}",
            f"{other_key}_{key}",
            rng.uuid(),
            f"abc{key}0",
        ]
        for _ in range(rng.randrange(4)):
            directory = rng.mostly(
                mailbox_dir, [f"{mailbox_dir}/old", f"{mailbox_dir}0"], share=0.9
            )
            file_sizes[
                directory, rng.mostly(f"msg_{key}.wav", edge_case_names, share=0.5)
            ] = rng.size()
    return {
        "voicemails": [
            (key, rng.tenant(), number) for key, number in mailbox_numbers.items()
        ],
        "voicemail_messages": messages,
        "voicemail_files": rng.with_copies(
            [(*path_parts, size) for path_parts, size in file_sizes.items()]
        ),
    }


def _generate_log_files(rng: _RandomValueGenerator) -> list[tuple]:
    log_dir = DEFAULT_LAYOUT.log_dir
    rotated_names = [f"switch.log.{i}" for i in range(25)]
    near_misses = [
        "switch.log",
        "switch.log.",
        "switch.log-3",
        "switch_log.3",
        "Switch.log.3",
    ]
    return [
        (node, directory, name, rng.flag(), rng.size(), rng.time())
        for node in ("one", "../two")
        for name in rotated_names + near_misses
        for directory in (log_dir, rng.choice([f"{log_dir}/archive", f"{log_dir}-old"]))
    ]
