WITH attempts AS (
    SELECT DISTINCT ON (pull_id, page_no) *
    FROM page_sizes
    ORDER BY pull_id, page_no, fetched_at DESC, page_id DESC
),
expected AS (
    SELECT pull_id, unnest(range(1, count(*) + 2))::INT AS page_no FROM attempts GROUP BY pull_id
),
walked AS (
    SELECT pull_id,
           CASE WHEN page_id IS NULL THEN 'missing_page'
                WHEN size IS NULL THEN 'bad_page'
                WHEN size = 0 OR size < per_page THEN 'complete' END AS outcome,
           page_no AS stop_page,
           sum(coalesce(size, 0)) OVER (PARTITION BY pull_id ORDER BY page_no)::BIGINT AS records
    FROM expected
    LEFT JOIN attempts USING (pull_id, page_no)
)
SELECT DISTINCT ON (pull_id) * FROM walked WHERE outcome IS NOT NULL ORDER BY pull_id, stop_page
