SELECT * FROM member_updates
