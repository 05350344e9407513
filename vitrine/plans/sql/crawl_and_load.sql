SELECT * FROM crawl_load
