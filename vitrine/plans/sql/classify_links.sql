SELECT link, produto, priority, n_products, n_rows FROM link_products
