SELECT recurring, count(*) AS customers,
       nullif(count(*) FILTER (WHERE membership = 0), 0) / count(*) AS no_membership,
       nullif(count(*) FILTER (WHERE membership = 1), 0) / count(*) AS has_membership
FROM shoppers WHERE recurring IS NOT NULL AND membership IS NOT NULL GROUP BY recurring
