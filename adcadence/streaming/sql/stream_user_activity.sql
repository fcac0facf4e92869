-- uses: user_activity_build
FROM user_activity_build
