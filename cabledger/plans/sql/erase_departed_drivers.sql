WITH recent AS (SELECT DISTINCT month FROM rides ORDER BY month DESC LIMIT 6),
marked AS (
    SELECT *, hack_license IN (SELECT hack_license FROM rides SEMI JOIN recent USING (month)) AS stays
    FROM merged_table
)
SELECT * EXCLUDE (stays)
       REPLACE (if(stays, medallion, NULL) AS medallion, if(stays, hack_license, NULL) AS hack_license)
FROM marked
