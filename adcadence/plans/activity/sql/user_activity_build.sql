-- uses: first_login, first_and_last_play, count_challenges, first_attributed_play
FROM first_login
LEFT JOIN first_and_last_play USING (user_id)
LEFT JOIN count_challenges USING (user_id)
LEFT JOIN first_attributed_play USING (user_id)
