SELECT make_timestamp(member) AS date, metric_name, metric_value, 'kpi' AS category
FROM kpis_by_scope
UNPIVOT (metric_value FOR metric_name IN (
    csat, nps, nps_promoter_pct, nps_detractor_pct, ces, sla_compliance, avg_response_time
))
WHERE scope = 'month' AND member IS NOT NULL
