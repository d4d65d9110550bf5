SELECT seq, name, stock_value, avg(stock_value) OVER () AS mean_stock
FROM products
QUALIFY stock_value > mean_stock
