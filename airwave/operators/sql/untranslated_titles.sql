-- Magazine titles without an English translation, with their log row counts.
SELECT title, count(*) AS n FROM magazine_log
WHERE title NOT IN (SELECT title FROM title_dictionary)
GROUP BY title
