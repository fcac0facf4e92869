-- uses: user_activity_build, dimension_before_june, changed_users
WITH selected AS (SELECT user_id FROM changed_users WHERE new_play OR new_challenge)
SELECT *, 2 AS written_by_run FROM user_activity_build SEMI JOIN selected USING (user_id)
UNION ALL
SELECT *, 1 FROM dimension_before_june ANTI JOIN selected USING (user_id)
