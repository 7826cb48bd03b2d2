SELECT product, count(*) OVER () AS n_products
FROM (SELECT DISTINCT unnest(products) AS product FROM account_docs) WHERE product IS NOT NULL ORDER BY product
