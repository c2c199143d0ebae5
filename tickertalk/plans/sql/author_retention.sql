WITH active AS (
    SELECT DISTINCT author, date_trunc('month', {{created_day}})::DATE AS month
    FROM (SELECT author, created FROM forum_posts UNION ALL SELECT author, created FROM forum_comments)
    WHERE author IS NOT NULL
), cohorts AS (
    SELECT author, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_size FROM active GROUP BY author
)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, count(*) AS authors, cohort_size
FROM active JOIN cohorts USING (author)
GROUP BY ALL
