SELECT site, link, data, hora, dotted AS valor, reason FROM checked_records
