SELECT product, units_sold,
       coalesce(c.complaints, 0) AS complaints,
       if(units_sold > 0, 100 * coalesce(c.complaints, 0) / units_sold, 0) AS rate_pct
FROM product_sales
LEFT JOIN complaint_counts c ON tag = product
