"""Job tests on small synthetic datasets with hand-computed expected results."""

from datetime import UTC, date, datetime

import pytest

from tests.support import collect_dicts, make_timestamp, write_table
from ticketlens.cli import jobs
from ticketlens.schemas import RAW_SCHEMAS


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return its sorted rows. Omitted tables are empty."""

    def run_job(
        job_name: str, *columns: str, options: dict | None = None, **tables
    ) -> list[tuple]:
        for table in RAW_SCHEMAS:
            rows = [
                {"fetched_at": make_timestamp(), **row} for row in tables.get(table, [])
            ]
            write_table(tmp_path, table, rows)
        result_df = jobs()[job_name](spark, str(tmp_path), **options or {})
        return sorted(
            tuple(row.values())
            for row in collect_dicts(result_df.selectExpr(*columns or "*"))
        )

    return run_job


def call(request_id, seconds, endpoint="tickets/1", status=200, **extra_fields):
    request_fields = {"endpoint": endpoint, "http_status": status, **extra_fields}
    return {
        "request_id": request_id,
        "collector_id": 1,
        "ts": make_timestamp(seconds),
        **request_fields,
    }


def answer(
    response_id, ticket_id, rating_code, created_at="2024-05-01", **extra_fields
):
    rating_fields = {
        "ratings": {"default_question": rating_code},
        "created_at": created_at,
    }
    return {"id": response_id, "ticket_id": ticket_id, **rating_fields, **extra_fields}


def message(message_id, created_at, ticket_id=1, **extra_fields):
    return {
        "id": message_id,
        "ticket_id": ticket_id,
        "created_at": created_at,
        **extra_fields,
    }


SURVEY_RESPONSES = [
    *[answer(1, 1, 103, "2024-05-01T23:00:00-03:00", feedback="late in Brazil")] * 2,
    answer(2, 1, -103, "2024-05-02T01:00:00Z"),
    answer(3, 2, 103),
    answer(4, 2, None, feedback="no code"),
    answer(5, 2, 101, "someday"),
    answer(6, None, 100),
]
CONVERSATION_MESSAGES = [
    message(5, "2024-01-02"),
    message(1, "soon"),
    message(4, "2024-01-02T03:00:00+03:00"),
    message(9, "2024-01-05"),
    message(9, "2024-01-01", fetched_at=make_timestamp(1)),
    message(2, None, ticket_id=2),
]


def test_request_types(run):
    endpoints = [
        "TICKETS",
        "tickets/1",
        "tickets/1",
        "tickets?x",
        "contacts/2",
        "/agents",
        None,
    ]
    methods = ["post", "Patch", "DELETE", None, "POST", "GET", "GET"]
    log = [
        call(request_id, 0, e, method=m)
        for request_id, (e, m) in enumerate(zip(endpoints, methods))
    ]
    assert run("classify_requests", request_log=log + log[:1]) == [
        (0, "ticket_create", 160),
        (1, "ticket_update", 160),
        (2, "ticket_get", 50),
        (3, "tickets_list", 100),
        (4, "contact_get", 100),
        (5, "other", 100),
        (6, "other", 100),
    ]


def test_rate_limit_window_includes_request_exactly_one_minute_old(run):
    burst = [call(request_id, 0) for request_id in range(50)]
    later_requests = [
        call(50, 15.25, status=429),
        call(51, 60),
        call(52, 60.000001),
        call(53, 1, "agents"),
    ]
    columns = ("request_id", "prior_calls", "remaining", "unsafe", "wait_seconds")
    audit = run(
        "rate_limit_audit", *columns, request_log=burst + later_requests + burst[:3]
    )
    assert audit[39:41] == [(39, 39, 11, False, 0), (40, 40, 10, True, 0)]
    assert audit[50:] == [
        (50, 50, 0, True, 44.75),
        (51, 50, 0, True, 0),
        (52, 1, 49, False, 0),
        (53, 0, 100, False, 0),
    ]


def test_rate_limit_status_as_of_latest_request(run):
    log = [
        call(1, 39.999999, ratelimit_remaining="9", ratelimit_total=" 400 "),
        call(2, 40, ratelimit_remaining="+8", ratelimit_total="399.0"),
        call(3, 100, "agents", status=500, ratelimit_remaining="7"),
    ]
    status_rows = run("rate_limit_status", request_log=log)
    assert len(status_rows) == 9
    assert (1, "ticket_get", 50, make_timestamp(100), 1, 49, 8, 400) in status_rows
    assert (1, "agents_list", 100, make_timestamp(100), 0, 100, 8, 400) in status_rows


def test_retried_page_replaces_failed_attempt(run):
    full_page, partial_page = "[{}, {}]", "[null]"
    attempts = [
        (1, 1, full_page),
        (1, 2, "[{"),
        (1, 2, partial_page),
        (2, 1, full_page),
        (2, 3, partial_page),
    ]
    attempts += [(3, 1, full_page), (3, 2, full_page), (3, 2, "<html>"), (4, 1, "[]")]
    pages = [
        dict(
            page_id=page_id,
            pull_id=pull_id,
            page_no=page_no,
            per_page=2,
            http_status=200,
            body=body,
        )
        for page_id, (pull_id, page_no, body) in enumerate(attempts)
    ]
    assert run("pull_completeness", ticket_pages=pages) == [
        (1, "complete", 2, 3),
        (2, "missing_page", 2, 2),
        (3, "bad_page", 2, 2),
        (4, "complete", 1, 0),
    ]


def test_latest_rating_keeps_latest_response_even_with_null_code(run):
    assert run("latest_rating", satisfaction_ratings=SURVEY_RESPONSES) == [
        (
            1,
            1,
            datetime(2024, 5, 2, 2, tzinfo=UTC),
            103,
            "Extremely Happy",
            5,
            "late in Brazil",
            2,
        ),
        (2, 4, datetime(2024, 5, 1, tzinfo=UTC), None, None, None, "no code", 3),
    ]


def test_merge_ratings_falls_back_to_ticket_rating_not_older_response(run):
    tickets = [
        {"id": ticket_id, "satisfaction_rating": "2"} for ticket_id in (1, 2, 3)
    ] + [{"id": 4}]
    assert run(
        "merge_ratings", tickets=tickets, satisfaction_ratings=SURVEY_RESPONSES
    ) == [
        (1, True, 5, "Extremely Happy", "late in Brazil"),
        (2, True, 2, None, "no code"),
        (3, False, 2, None, None),
        (4, False, None, None, None),
    ]


def test_threads_sort_by_timestamp_then_id_with_nulls_last(run):
    columns = ("ticket_id", "message_count", "first_at", "last_at", "conversations.id")
    first_at, last_at = (datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2))
    assert run(
        "ticket_threads", *columns, ticket_conversations=CONVERSATION_MESSAGES
    ) == [
        (1, 4, first_at, last_at, [9, 4, 5, 1]),
        (2, 1, None, None, [2]),
    ]


def test_thread_pages_preserve_message_order(run):
    columns = ("ticket_id", "page_no", "conversations.id")
    options = {"page_size": 3}
    pages = run(
        "ticket_thread_pages",
        *columns,
        options=options,
        ticket_conversations=CONVERSATION_MESSAGES
    )
    assert pages == [(1, 1, [9, 4, 5]), (1, 2, [1]), (2, 1, [2])]


def test_conversation_analysis_reports_first_response_and_sentiment_change(run):
    negative_text = "quero cancelar, ruim"
    positive_text = "adorei, excelente"
    messages = [
        message(1, "2024-01-01T09:00:00Z", incoming=True, body_text=negative_text),
        message(2, "2024-01-01T08:00:00Z", incoming=None, body_text=negative_text),
        message(3, "2024-01-01T10:30:00Z", incoming=True, body_text=negative_text),
        message(
            3, "2024-01-01T10:30:00Z", incoming=False, fetched_at=make_timestamp(1)
        ),
        message(4, "never", incoming=False),
        message(0, None, incoming=True, body_text=positive_text),
        message(5, "2024-01-01", ticket_id=2, incoming=False),
        message(6, "2024-01-01", ticket_id=3, incoming=True),
    ]
    tickets = [
        {
            "id": 1,
            "created_at": "2024-01-01T09:00:00Z",
            "fr_due_by": "2024-01-01T07:30:00-03:00",
        },
        {"id": 2, "created_at": "2024-01-02"},
    ]
    assert run(
        "conversation_analysis_run", ticket_conversations=messages, tickets=tickets
    ) == [
        (1, 2, 2, 1.5, True, 1, "negative", "positive"),
        (2, 0, 1, -24, None, 0, None, None),
        (3, 1, 0, None, None, 0, "neutral", "neutral"),
    ]


def test_validation_counts_every_raw_row(run):
    oversized_ticket = {
        "id": 1,
        "subject": "\U0001f600" * 500,
        "tags": ["a" * 250, None, "b" * 249],
    }
    tickets = [
        oversized_ticket,
        oversized_ticket,
        {"id": 2, "type": "t" * 51, "due_by": "2023-02-29", "created_at": ""},
    ]
    report = run(
        "schema_validation", tickets=tickets, agents=[{"id": 1, "updated_at": " "}]
    )
    assert len(report) == 21
    assert [row for row in report if row[3]] == [
        ("agents", "updated_at", "bad_time", 1, 1),
        ("tickets", "due_by", "bad_time", 1, 3),
        ("tickets", "id", "repeated_key", 1, 3),
        ("tickets", "tags", "too_long", 2, 3),
        ("tickets", "type", "too_long", 1, 3),
    ]


def ticket(ticket_id, status, created_at, updated_at=None, **extra_fields):
    return {
        "id": ticket_id,
        "status": status,
        "created_at": created_at,
        "updated_at": updated_at,
        **extra_fields,
    }


HELPDESK_TABLES = {
    "tickets": [
        ticket(
            1,
            4,
            "2024-01-01",
            "2024-01-02",
            responder_id=7,
            requester_id=1,
            tags=["a, a"],
        ),
        ticket(
            2,
            4,
            "2024-01-01",
            "2024-01-03",
            responder_id=7,
            requester_id=1,
            tags=["b", " a"],
        ),
        ticket(
            3,
            5,
            "2024-01-31T22:00:00-03:00",
            responder_id=9,
            requester_id=2,
            tags=["A"],
        ),
        ticket(4, 2, "unknown", tags=["a"]),
    ],
    "satisfaction_ratings": [answer(1, 1, 103, agent_id=8), answer(2, 2, -101)],
    "sentiment_labels": [{"ticket_id": 2, "sentiment_label": "negative"}],
    "agents": [{"id": 7, "name": "Ana"}, {"id": 8, "name": "Bia"}],
    "product_sales": [{"product": "a"}, {"product": "unsold"}],
}


def test_scorecard_includes_agents_without_tickets_or_name(run):
    assert run("agent_scorecard", **HELPDESK_TABLES) == [
        (7, "Ana", 2, 2, 1, 50, 3.5),
        (8, "Bia", 0, 0, 0, None, None),
        (9, None, 1, 0, 0, None, None),
    ]


def test_ticket_counts_once_per_product(run):
    assert run("product_satisfaction", **HELPDESK_TABLES) == [
        ("a", 3, 1, 3.5, 1 / 3),
        ("unsold", 0, 0, None, None),
    ]


def test_top_complaints_counts_every_tag_occurrence_by_utc_month(run):
    assert run("top_complaints_monthly", **HELPDESK_TABLES) == [
        (date(2024, 1, 1), 1, "a", 3),
        (date(2024, 1, 1), 2, "b", 1),
        (date(2024, 2, 1), 1, "A", 1),
    ]


def test_kpi_backfill_groups_by_month_and_omits_null_metrics(run):
    january, february = (datetime(2024, month, 1, tzinfo=UTC) for month in (1, 2))
    assert run(
        "kpi_monthly_backfill", "date", "metric_name", "metric_value", **HELPDESK_TABLES
    ) == [
        (january, "avg_response_time", 36),
        (january, "ces", 0.2),
        (january, "csat", 3.5),
        (january, "nps", 0),
        (january, "nps_detractor_pct", 50),
        (january, "nps_promoter_pct", 50),
        (january, "sla_compliance", 50),
        (february, "ces", 2),
    ]
