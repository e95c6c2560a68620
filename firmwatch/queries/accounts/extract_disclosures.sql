WITH document AS (
    SELECT company_number, ' ' || lower(regexp_replace(doc_text, '[^A-Za-z]+', ' ', 'g')) || ' ' AS words,
           [{'quote': regexp_replace(sentence, '^[[:space:]]+|[[:space:]]+$', '', 'g'),
             'words': ' ' || lower(regexp_replace(sentence, '[^A-Za-z]+', ' ', 'g')) || ' '}
            FOR sentence IN regexp_extract_all(doc_text, '(?s).*?(?:[.!?][[:space:]]|$)')] AS sentences
    FROM accounts_documents
    WHERE doc_text <> ''
), quoted AS (
    SELECT company_number, words,
           [s.quote FOR s IN sentences
            IF contains(s.words, ' going concern ') AND NOT contains(s.words, ' no material uncertainty ')
               AND regexp_matches(s.words, ' (material uncertainty|other than|emphasis of matter) ')][1] AS survival,
           [s.quote FOR s IN sentences
            IF regexp_matches(s.words, ' auditors? ')
               AND regexp_matches(s.words, ' (resigned|removed) ')][1] AS auditor,
           [s.quote FOR s IN sentences
            IF regexp_matches(s.words, ' (directors?|close family|key management) ')
               AND regexp_matches(s.words, ' (loan|lent|leased|sold|purchased) ')
               AND NOT regexp_matches(s.words, ' (no|group|exemption) ')][1] AS dealing
    FROM document
)
SELECT company_number,
       survival IS NOT NULL AS going_concern, coalesce(survival, '') AS going_concern_ev,
       auditor IS NOT NULL AS auditor_resignation, coalesce(auditor, '') AS auditor_resign_ev,
       dealing IS NOT NULL AS related_party, coalesce(dealing, '') AS related_party_ev,
       coalesce([kind FOR kind IN ['dormant', 'micro', 'abridged'] IF contains(words, ' ' || kind || ' ')][1],
                if(regexp_matches(words, ' (strategic|independent auditor) '), 'full', 'unknown')) AS accounts_kind
FROM quoted
