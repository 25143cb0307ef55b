-- Every region with stored prices.
SELECT DISTINCT region FROM product_rate
