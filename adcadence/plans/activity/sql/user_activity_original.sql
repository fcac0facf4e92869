-- uses: first_login_with_ties, first_and_last_play, count_challenges, min_attribution
FROM first_login_with_ties
LEFT JOIN first_and_last_play USING (user_id)
LEFT JOIN count_challenges USING (user_id)
LEFT JOIN min_attribution USING (user_id)
