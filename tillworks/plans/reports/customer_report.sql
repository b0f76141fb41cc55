WITH labelled AS (
    SELECT unnest(['gender', 'recurring', 'membership', 'neighbourhood', 'region']) AS section,
           unnest([gender, recurring, membership::VARCHAR, pieces[-3], if(len(pieces) >= 3, pieces[-2], NULL)]) AS label
    FROM (SELECT *, string_split(address, ', ') AS pieces FROM shoppers)
)
SELECT section, label, count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY section) AS share
FROM labelled WHERE label IS NOT NULL GROUP BY section, label
