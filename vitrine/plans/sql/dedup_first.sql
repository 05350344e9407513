SELECT * FROM crawler_firsts
