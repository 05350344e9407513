SELECT * FROM crawler_firsts ANTI JOIN produtos USING (link, data, hora)
