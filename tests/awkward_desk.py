"""Generate a small help desk dataset by sampling from lists of edge cases.

All data is synthetic: the people, addresses, phone, tax and card numbers, the messages, and the
deliberately malformed texts and pages.
"""

import json
import random
from datetime import timedelta

from tests.support import make_timestamp, write_table

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    " ",
    "ontem",
    "2024",
    "10:30:00",
    "2024-02-29",
    "2023-02-29",
    " 2024-10-01T00:00:00Z  ",
    "2024-10-01T02:59:59.999999+03:00",
    "2024-09-30T21:00:00-03:00",
    "2024-07-01T00:30:00-00:30",
    "2024-06-30T23:59:00-23:59",
    "2024-03-10 02:30:00",
    "2024-03-05T14:07:09.5",
    "2024-03-05T14:07:09.1234567Z",
    "2024-03-05T24:00:00Z",
    "2024-03-05T14:07:60Z",
    "2024-03-05T14:07Z",
    "2024-3-5",
    "2024-03-05Z",
    "2024-03-05t14:07:09z",
    "2024-03-05T14:07:09Z\n",
    "\t2024-03-05",
    "２０２４-03-05",
    "0000-01-01T00:00:00Z",
    "1500-06-01T12:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "2025-01-01T01:00:00Z",
    "9999-12-30T00:00:00Z",
]
TEXT_FRAGMENTS = [
    "não funciona",
    "na\u0303o gostei",
    "ÓTIMO atendimento",
    "de que para",
    "<div>Olá,<br></div>",
    "ana.lima+x@example.com",
    "éana@example.org",
    "e\u0301ana@example.org\u0301",
    "\U0001d400ana@example.org",
    "ana@example.org\U0001d400",
    ".-a@example.c|m|",
    "a@example.com.b@example.org",
    "+55 (11) 90000-0001",
    "2023 2024",
    "1234\u00a05678",
    "１２３４５６７８",
    "000.000.001-91",
    "00000000191",
    "00.000.000/0001-91",
    "00000000000191",
    "4000 0000 0000 0002",
    "²4000000000000002",
    "4000-0000-0000-0002",
    "[EMAIL] [PHONE [CPF]",
    "https://example.com/a?b=1#c",
    'HTTP://example.com "http://example.com/x"</a>',
    "ﬁm Straße ΟΔΟΣ İ ½ 日本語 \U0001f600",
    "\t\r\n\u2028\u0085\x1f",
    "'\\\"\x00",
    "a b c_d",
]
RATING_TEXTS = [
    *(
        "good",
        "Dissatisfied",
        "not good",
        "BAD",
        "great price, bad delivery",
        "Excellent",
        "poor",
    ),
    *(
        "1",
        "2",
        "3",
        "4",
        "5",
        "03",
        "0",
        "9",
        "10",
        "5.0",
        " 4",
        "5\n",
        "５",
        "9" * 30,
        "ok",
        "",
    ),
]
TAGS = [
    "lamp",
    "Lamp",
    " lamp\t",
    "\u00a0desk\u3000",
    "desk, lamp,",
    "two words",
    "",
    ",",
    None,
]
EDGE_CASE_RECORDS = [
    *(
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        '"{\\"id\\": 1}"',
        '{"ID": 1}',
        '{"ticket": {"id": 1}}',
    ),
    *(
        '{"id": "007"}',
        '{"id": -3}',
        '{"id": "-3"}',
        '{"id": " 3"}',
        '{"id": ""}',
        '{"id": "３"}',
    ),
    *('{"id": 4.0}', '{"id": 4e0}', '{"id": true}', '{"id": 9223372036854775807}'),
    *('{"id": 9223372036854775808}', '{"id": "9223372036854775808"}'),
    '{"id": 1, "subject": 5, "status": "4", "requester_id": 1.5, "updated_at": 2024, "tags": 3}',
    '{"id": 2, "subject": "", "status": 2147483648, "requester_id": -1, "tags": " a,b "}',
    '{"id": 3, "subject": {"a": 1}, "status": 4.0, "tags": ["a", null, 1, ["b"], "c"], "x": [1]}',
    '{"id": 4, "tags": [], "custom_fields": [1], "updated_at": "2024-02-30"}',
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "<html></html>",
        '{"errors": []}',
        '[{"id": 1}',
        '[{"id": 1}] x',
    ),
    *('[{"id": 1}][]', '[{"id": 1}],[]', '[{"id": 1}]]', "[{'id': 1}]", '"[]"'),
]
ENDPOINTS = [
    "tickets",
    "Tickets/1",
    "/tickets",
    "contacts",
    "CONTACTS/2",
    "agents/3",
    "surveys",
]
SENTIMENTS = ["positive", "neutral", "negative", "Negative", "all", None]
QUOTAS = [None, "", "399", " 12 ", "-5", "+7", "399.0", "many", "\t1", "9" * 20]
TICKET_IDS = [-1, 0, *range(1, 240), 2**63 - 1]


def generate_edge_case_texts(count: int, seed: int = 1) -> list[str | None]:
    """Generate texts by concatenating edge-case fragments, with and without separators."""
    rng = random.Random(seed)
    texts = [None, "", " ", "0123456789", "abcde fghi", "abcde fghij", *TEXT_FRAGMENTS]
    while len(texts) < count:
        fragments = rng.choices(TEXT_FRAGMENTS, k=rng.randint(2, 6))
        texts.append(
            "".join(part + rng.choice(["", " ", " ", "-", "."]) for part in fragments)
        )
    return texts


class _HelpdeskDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.texts = generate_edge_case_texts(300, seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def some(self, choices, max_size: int):
        return self.pick(
            None, *[self.random.choices(choices, k=n) for n in range(max_size + 1)]
        )

    def time(self):
        valid_ts = make_timestamp() - timedelta(hours=12 * self.random.randrange(600))
        return self.pick(
            self.pick(*EDGE_CASE_TIMESTAMPS), valid_ts.strftime("%Y-%m-%dT%H:%M:%SZ")
        )

    def versions(self, ids, row_factory):
        """Generate 1-3 versions per id plus exact duplicates. One row is a third of the output."""
        rows = [
            {**row_factory(), "id": key, "fetched_at": make_timestamp(version * 1e-6)}
            for key in ids
            for version in self.random.sample(range(4), self.pick(1, 1, 2, 3))
        ]
        return self.with_repeats(rows)

    def with_repeats(self, rows):
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))

    def ticket(self):
        start = make_timestamp() - timedelta(days=self.random.randrange(360))
        duration = timedelta(
            hours=self.pick(-1, 0, 5, 24, 24, 90), microseconds=self.pick(0, 0, 1)
        )
        valid_timestamps = (start.isoformat(), (start + duration).isoformat())
        timestamps = self.pick(valid_timestamps, (self.time(), self.time()))
        return {
            "subject": self.pick(*self.texts, "\U0001f600" * 500, "x" * 501),
            "description": self.pick(*self.texts),
            "status": self.pick(2, 3, 4, 4, 4, 4, 5, 6, 7, 10, -9, None),
            "priority": self.pick(1, 2, 3, 4, 10, -1, None),
            "type": self.pick("Question", "y" * 51, None),
            "created_at": timestamps[0],
            "updated_at": timestamps[1],
            "due_by": self.time(),
            "fr_due_by": self.time(),
            "requester_id": self.pick(1, 1, None, *self.random.choices(range(60), k=3)),
            "responder_id": self.pick(1, 2, 3, 99, None),
            "group_id": self.pick(1, 1, 2, None, self.random.randrange(40)),
            "tags": self.some(
                [*TAGS, *"abcdefghijkl", "z" * 499, "～", "\U0001f600"], 5
            ),
            "satisfaction_rating": self.pick(None, self.pick(*RATING_TEXTS)),
            "custom_fields": self.pick(None, [], [("a", None), ("", 'é"\n')]),
        }

    def message(self):
        return {
            "id": self.random.randrange(1000),
            "user_id": self.pick(1, None),
            "incoming": self.pick(True, False, None),
            "body_text": self.pick(*self.texts),
            "created_at": self.time(),
        }

    def thread_message(self):
        return {
            **self.message(),
            "ticket_id": self.pick(1, 1, self.random.randrange(40)),
        }

    def person(self):
        return {
            "email": self.pick("ana@example.com", "", None, None),
            "name": self.pick("Ana", " Ana ", "n" * 201, None),
            "mobile": self.pick("90000-0001", None),
            "phone": self.pick("3000-0001", None),
            "company_id": self.pick(1, 2, None),
            "available": self.pick(True, False, None),
        }

    def enrichment(self):
        requester = self.pick(None, self.person(), self.person())
        return {
            **self.ticket(),
            "description": self.pick(None, self.pick(*self.texts)),
            "description_text": self.pick(None, "", self.pick(*self.texts)),
            "conversations": self.some([self.message(), {}, None], 2),
            "requester": requester,
            **{
                f"requester_{field}": value
                for field, value in (requester or {}).items()
            },
        }

    def answer(self, rating_id):
        rating_code = self.pick(
            103, 102, 101, 100, -101, -102, -103, 1, 2, 3, 999, 0, None
        )
        ratings = [("other", 101), ("default_question", rating_code)]
        return {
            "id": rating_id,
            "ticket_id": self.pick(
                7, None, 9999, *self.random.choices(TICKET_IDS, k=4)
            ),
            "user_id": self.pick(None, self.random.randrange(50)),
            "agent_id": self.pick(1, 2, None, self.random.randrange(50)),
            "ratings": self.pick(None, [], [("Default_Question", 103)], *[ratings] * 9),
            "feedback": self.pick(*self.texts),
            "created_at": self.time(),
        }

    def pages(self):
        page_keys = [
            (pull_id, page_no)
            for pull_id in range(60)
            for page_no in range(7)
            for _attempt in range(self.pick(0, *[1] * 6, 2))
        ]
        for page_id, (pull_id, page_no) in enumerate(
            [*page_keys, (98, 2**31 - 1), (99, -1)]
        ):
            valid_records = [
                json.dumps({"id": self.pick(*TICKET_IDS), **self.ticket()}, indent=1)
            ]
            records = self.random.choices(
                valid_records * 9 + EDGE_CASE_RECORDS, k=self.pick(0, 1, *[2] * 9, 3)
            )
            yield {
                "page_id": page_id,
                "pull_id": pull_id,
                "page_no": page_no,
                "per_page": self.pick(0, 2, 2, 2),
                "http_status": self.pick(None, 429, *[200] * 30),
                "body": self.pick(
                    self.pick(*MALFORMED_BODIES), *[f" [{','.join(records)}]\n"] * 7
                ),
                "fetched_at": make_timestamp(self.pick(0, 1)),
            }

    def call(self, request_id):
        return {
            "request_id": request_id,
            "collector_id": self.pick(*[1] * 9, 2, self.random.randrange(30)),
            "ts": make_timestamp(
                5 * self.random.randrange(-10, 30) + self.pick(0, 0, 1e-6)
            ),
            "endpoint": self.pick("tickets/5", self.pick(*ENDPOINTS, None)),
            "method": self.pick(*["GET"] * 6, None, "post", "Put", "PATCH", " POST"),
            "http_status": self.pick(*[200] * 6, 399, 400, None),
            "ratelimit_remaining": self.pick(*QUOTAS),
            "ratelimit_total": self.pick(*QUOTAS),
        }

    def label(self, ticket_id):
        return {
            "ticket_id": ticket_id,
            "sentiment_label": self.pick(*SENTIMENTS),
            "sentiment_score": self.pick(
                self.random.random(),
                self.pick(0.0, 0.15, 0.95, 1.0, 1.5, -0.1, float("nan"), None),
            ),
        }


def write_edge_case_tables(output_dir, seed: int = 7) -> None:
    """Write all twelve raw tables."""
    gen = _HelpdeskDataGenerator(seed)
    sales = {
        "lamp": 10,
        "desk": 0,
        "Lamp": -5,
        "a": None,
        " lamp": 3,
        "unsold": 9,
        "": 1,
    }
    tables = {
        "tickets": gen.versions(TICKET_IDS, gen.ticket),
        "ticket_updates": gen.versions(range(100, 280), gen.ticket),
        "ticket_details": gen.versions(range(30, 260), gen.enrichment),
        "saved_tickets": gen.versions(
            [*range(10, 120), *range(235, 270)], gen.enrichment
        ),
        "ticket_conversations": gen.versions(range(400), gen.thread_message),
        "contacts": gen.versions(
            range(1, 70, 2), lambda: {**gen.ticket(), **gen.person()}
        ),
        "agents": [{**gen.ticket(), **gen.person(), "id": key} for key in range(12)],
        "satisfaction_ratings": gen.with_repeats(
            [gen.answer(key) for key in range(500)]
        ),
        "sentiment_labels": [gen.label(key) for key in range(20, 260)],
        "product_sales": [
            {"product": name, "units_sold": n} for name, n in sales.items()
        ],
        "ticket_pages": gen.with_repeats(list(gen.pages())),
        "request_log": gen.with_repeats([gen.call(key) for key in range(700)]),
    }
    for table, rows in tables.items():
        write_table(output_dir, table, rows)
