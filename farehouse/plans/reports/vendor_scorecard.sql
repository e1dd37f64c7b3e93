-- Each vendor's shares and rank within its month.
SELECT pickup_month, vendor_id, label AS vendor_name, count(*) AS trips,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS market_share,
       count(*) FILTER (store_and_fwd_flag = 'Y') / count(*) AS forwarded_share,
       count(*) FILTER (payment_type = 4) / count(*) AS disputed_share,
       (rank() OVER (PARTITION BY pickup_month ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM trips LEFT JOIN code_labels ON dimension = 'dim_vendor' AND code = vendor_id::VARCHAR
GROUP BY pickup_month, vendor_id, label
