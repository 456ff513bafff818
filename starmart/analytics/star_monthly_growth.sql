WITH monthly AS (
    SELECT product_category_name, date_trunc('month', bought)::DATE AS month_start, coalesce(sum(price), 0) AS revenue
    FROM ${star_orders}
    WHERE bought IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        this.product_category_name,
        this.month_start,
        this.revenue::DECIMAL(28, 2) AS revenue,
        coalesce(sum(other.revenue) FILTER (other.month_start = this.month_start - INTERVAL 1 MONTH), 0)::DECIMAL(28, 2)
            AS previous_month,
        coalesce(sum(other.revenue) FILTER (other.month_start = this.month_start - INTERVAL 1 YEAR), 0)::DECIMAL(28, 2)
            AS previous_year,
        (sum(other.revenue) FILTER (year(other.month_start) = year(this.month_start)))::DECIMAL(28, 2) AS year_to_date
    FROM monthly AS this
    JOIN monthly AS other
        ON other.product_category_name IS NOT DISTINCT FROM this.product_category_name
        AND other.month_start <= this.month_start
    GROUP BY 1, 2, 3
)
SELECT
    *,
    (revenue - previous_month)::DOUBLE / nullif(previous_month, 0)::DOUBLE AS month_growth,
    (revenue - previous_year)::DOUBLE / nullif(previous_year, 0)::DOUBLE AS year_growth
FROM compared
