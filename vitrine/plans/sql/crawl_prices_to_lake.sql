SELECT site, link, data, hora, valor FROM crawled
