SELECT id, hour(created_at)::INT AS hour_of_day,
       list_extract(
           ['Доброй ночи', 'Доброе утро', 'Добрый день', 'Добрый вечер'], hour_of_day // 6 + 1
       ) AS greeting
FROM messages
