WITH document AS (
    SELECT company_number, [lower(word) FOR word IN regexp_extract_all(doc_text, '[A-Za-z]+')] AS words
    FROM accounts_documents
), occurrence AS (
    SELECT company_number, unnest(words) AS word, corpus, relative_length
    FROM (SELECT *, count(*) OVER () AS corpus, len(words) / avg(len(words)) OVER () AS relative_length
          FROM document
          WHERE len(words) > 0)
), hit AS (
    SELECT question, company_number, corpus, relative_length, count(*) AS tf,
           count(*) OVER (PARTITION BY question, word) AS df
    FROM occurrence
    JOIN (SELECT question, unnest(string_split(question, ' ')) AS word
          FROM (SELECT unnest(['material uncertainty going concern', 'auditor resigned dispute',
                               'director loan unpaid']) AS question)) USING (word)
    GROUP BY question, word, company_number, corpus, relative_length
)
SELECT question, company_number,
       (row_number() OVER (PARTITION BY question ORDER BY round(score, 9) DESC, company_number))::INT AS position, score
FROM (SELECT question, company_number,
             sum(ln(1 + (corpus - df + 0.5) / (df + 0.5))
                 * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
      FROM hit
      GROUP BY ALL)
QUALIFY position <= 20
