SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month FROM fact
