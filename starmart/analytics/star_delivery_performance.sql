SELECT
    customer_state,
    purchase_month,
    count(*) AS delivered,
    count(*) FILTER (arrived > promised) AS late,
    late / delivered AS late_share,
    avg(arrived - bought) AS mean_days,
    list_sort(list(arrived - bought))[(delivered + 1) // 2]::INT AS median_days,
    list_sort(list(arrived - bought))[(9 * delivered + 9) // 10]::INT AS p90_days
FROM ${star_orders}
WHERE bought IS NOT NULL AND arrived IS NOT NULL AND promised IS NOT NULL
GROUP BY customer_state, purchase_month
