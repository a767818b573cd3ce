"""Test operator options and edge cases. All personal data is synthetic."""

import pytest

from tests.support import (
    collect_by_key,
    collect_dicts,
    create_df,
    make_timestamp,
    create_df_from_dicts,
)
from ticketlens.operators import (
    complaints,
    customers,
    dashboards,
    enrichment,
    kpis,
    pages,
)
from ticketlens.operators.preparation import prepare_tickets
from ticketlens.schemas import (
    ENRICHED_TICKET_SCHEMA,
    TICKET_DETAILS_SCHEMA,
    TICKET_PAGE_SCHEMA,
)


def test_effort_score_falls_back_to_ticket_counts_per_group(spark):
    rows = [
        (1, 1, 5),
        (1, 1, 4),
        (1, 2, 4),
        (2, 1, 4),
        (2, 1, 4),
        (2, 3, 4),
        (3, None, 5),
    ]
    tickets_df = create_df(spark, "group_id int, requester_id int, status int", rows)
    ces_by_group = dict(
        kpis.all_kpis(tickets_df, ["group_id"]).select("group_id", "ces").collect()
    )
    assert ces_by_group == {1: 1.5, 2: 0.15, 3: None}


def test_out_of_range_ratings_are_ignored(spark):
    scores = [1.0, 2.5, 5.0, 0.0, 6.0, float("nan"), None]
    metrics = kpis.ticket_kpis(
        create_df(spark, "satisfaction_rating double", zip(scores))
    ).first()
    assert (metrics.rated_tickets, metrics.passives, metrics.nps) == (3, 1, 0)
    assert metrics.csat == pytest.approx(8.5 / 3)
    assert metrics.compliance_pct is None


def test_median_hours_for_even_odd_and_all_null_groups(spark, many_partitions):
    hours_by_team = {
        1: [1, 2, 2, 2, 9, 30, 40, 50],
        2: [-1, 24, 100],
        3: [None],
        4: [7, 7],
    }
    rows = [
        (
            team,
            4,
            make_timestamp(),
            None if hours is None else make_timestamp(3600 * hours),
        )
        for team, durations in hours_by_team.items()
        for hours in durations
    ]
    tickets_df = create_df(
        spark, "team int, status int, created_at timestamp, updated_at timestamp", rows
    )
    sla_by_team = collect_by_key(kpis.service_level(tickets_df, ["team"]), "team")
    assert {t: row["median_hours"] for t, row in sla_by_team.items()} == {
        1: 5.5,
        2: 24,
        3: None,
        4: 7,
    }
    assert {t: row["within_sla"] for t, row in sla_by_team.items()} == {
        1: 5,
        2: 2,
        3: 0,
        4: 2,
    }


def test_prepare_tickets_handles_missing_and_already_flattened_columns(spark):
    raw_df = create_df(
        spark, "id string, subject string, tags string", [("7", "Olá!", "a, a,b")]
    )
    prepared_df = prepare_tickets(raw_df)
    (ticket,) = collect_dicts(prepared_df)
    assert (ticket["id"], ticket["cleaned_text"], ticket["tags"]) == (
        7,
        "Ola !",
        "a, a,b",
    )
    assert (ticket["status_name"], ticket["satisfaction_rating"]) == (
        "Unknown (null)",
        None,
    )
    assert dict(complaints.count_complaints(prepared_df).collect()) == {"a": 2, "b": 1}


def test_omitted_filter_selects_all_rows(spark):
    tickets_df = create_df(
        spark, "id int, status int, priority int", [(1, 2, None), (2, None, 4)]
    )
    assert collect_by_key(dashboards.ticket_list(tickets_df)).keys() == {1, 2}
    assert collect_by_key(
        dashboards.ticket_list(tickets_df, statuses=["Open"])
    ).keys() == {1}
    assert collect_by_key(dashboards.ticket_list(tickets_df, priorities=[])) == {}


def test_enrichment_updates_only_included_fields(spark):
    tickets_df = create_df_from_dicts(
        spark, ENRICHED_TICKET_SCHEMA, {"id": 1, "requester_name": "Ana"}
    )
    detail_row = {
        "id": 1,
        "conversations": [],
        "requester": {"email": "ana@example.com"},
    }
    details_df = create_df_from_dicts(spark, TICKET_DETAILS_SCHEMA, detail_row)

    def get_enriched_fields(*includes):
        row = enrichment.enrich(tickets_df, details_df, includes).first()
        return row.conversations, row.requester_email, row.requester_name

    assert get_enriched_fields("conversations") == ([], None, "Ana")
    assert get_enriched_fields("requester") == (None, "ana@example.com", None)
    with pytest.raises(ValueError, match="company"):
        get_enriched_fields("company")


def test_merge_with_keep_saved_preserves_existing_rows(spark):
    saved_df = create_df_from_dicts(spark, ENRICHED_TICKET_SCHEMA, {"id": 1})
    batch_df = create_df_from_dicts(
        spark, ENRICHED_TICKET_SCHEMA, {"id": 1, "requester_email": ""}, {"id": 2}
    )
    for keep_saved, outcome in ((False, "replaced"), (True, "kept")):
        merged_df = enrichment.merge_progress(saved_df, batch_df, keep_saved=keep_saved)
        assert dict(merged_df.select("id", "outcome").collect()) == {
            1: outcome,
            2: "added",
        }


def collect_parsed_pages(spark, bodies, *columns):
    responses = [
        {"page_id": n, "http_status": 200, "body": body}
        for n, body in enumerate(bodies)
    ]
    parsed_df = pages.parse_pages(
        create_df_from_dicts(spark, TICKET_PAGE_SCHEMA, *responses)
    )
    return sorted(
        map(
            tuple,
            parsed_df.select("page_id", "position", "problem", *columns).collect(),
        )
    )


def test_parse_pages_preserves_raw_text_of_rejected_input(spark):
    # The second body is intentionally truncated.
    first_body = (
        '[{"id": 1, "id": 2, "custom_fields": {"a": 1}}, {"id":  "x", "n": 1.50}, null]'
    )
    assert collect_parsed_pages(
        spark, [first_body, '[{"id"', "[]"], "raw_text", "id", "custom_fields"
    ) == [
        (0, 1, None, None, 2, {"a": "1"}),
        (0, 2, "bad_id", first_body, None, None),
        (0, 3, "bad_id", None, None, None),
        (1, 0, "bad_page", '[{"id"', None, None),
    ]


def test_oversized_or_deeply_nested_field_does_not_affect_other_fields(spark):
    huge_number = "9" * 1_200
    nested_array = "[" * 1_500 + "]" * 1_500
    bodies = [
        f'[{{"id": 1, "status": {huge_number}, "subject": "{huge_number}"}}, {{"id": {huge_number}}}, {{"id": "3"}}]',
        f'[{{"id": 4, "status": 2, "subject": {nested_array}, "ratio": 0.{huge_number}}}]',
        f'[{{"id": 5, "status": {huge_number}, "subject": NaN}}]',
    ]
    assert collect_parsed_pages(spark, bodies, "id", "status", "subject") == [
        (0, 1, None, 1, None, huge_number),
        (0, 2, "bad_id", None, None, None),
        (0, 3, None, 3, None, None),
        (1, 1, None, 4, 2, None),
        (2, 0, "bad_page", None, None, None),
    ]
    page = {
        "pull_id": 7,
        "page_no": 1,
        "per_page": 9,
        "http_status": 200,
        "body": bodies[0],
    }
    (outcome,) = pages.pull_outcomes(
        create_df_from_dicts(spark, TICKET_PAGE_SCHEMA, page)
    ).collect()
    assert tuple(outcome) == (7, "complete", 1, 3)


def test_churn_counts_whole_days(spark):
    days_ago = [90.5, 91, -1 / 24]
    rows = [
        *((n, make_timestamp(-86400 * days)) for n, days in enumerate(days_ago)),
        (3, None),
    ]
    profiles_df = create_df(spark, "id int, last_updated_at timestamp", rows)
    churn_df = customers.with_churn(profiles_df, make_timestamp()).select(
        "id", "days_since_last", "churn"
    )
    expected = [(0, 90, 0), (1, 91, 1), (2, -1, 0), (3, None, 0)]
    assert sorted(map(tuple, churn_df.collect())) == expected


def test_satisfaction_is_zero_when_all_mean_scores_are_equal(spark):
    profiles_df = create_df(
        spark, "id int, mean_score double", [(1, 0.7), (2, 0.7), (3, None)]
    )
    scaled_df = customers.with_satisfaction(profiles_df).select("id", "satisfaction")
    assert dict(scaled_df.collect()) == {1: 0, 2: 0, 3: None}
