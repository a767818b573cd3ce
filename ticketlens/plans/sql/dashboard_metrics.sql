SELECT csat, nps, promoter_pct, detractor_pct, 100 - promoter_pct - detractor_pct AS neutral_pct,
       avg_hours, compliance_pct, within_sla, resolved
FROM csat_score
POSITIONAL JOIN nps_score
POSITIONAL JOIN sla_compliance
