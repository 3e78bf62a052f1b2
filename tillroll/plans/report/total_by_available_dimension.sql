SELECT * FROM gender_bar WHERE (SELECT count(gender) > 0 FROM kept_pair)
UNION ALL
SELECT * FROM age_bar WHERE (SELECT count(*) > 0 AND count(gender) = 0 FROM kept_pair)
