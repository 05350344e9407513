SELECT id, link, produto FROM produtos JOIN link_products USING (link)
