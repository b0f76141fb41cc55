SELECT rate_name, rate IS DISTINCT FROM 0 AS discounted, count(*) AS products, count(*) - count(rate) AS null_rates,
       avg(rate) AS mean_rate, avg(markup) AS mean_markup
FROM (SELECT unnest(['normal_day_discount', 'holiday_discount']) AS rate_name,
             unnest([normal_day_discount, holiday_discount]) AS rate, markup FROM products)
GROUP BY 1, 2
