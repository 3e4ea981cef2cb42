"""A small table of labelled URLs. All are invented, on names reserved for examples."""

ALLOWED = """
https://www.city-library.example/catalogue/new-books
https://library.example/en/opening-hours
https://docs.python-guide.example/tutorial/introduction.html
https://docs.database.example/en/latest/install/
https://www.university.example/research/physics/papers/412
https://physics.university.example/people/staff
https://news.example/world/2021/05/14/election-results
https://www.daily-news.example/local/weather/today
https://blog.travelnotes.example/en/315
https://blog.gardening.example/2019/03/planting-tomatoes
https://recipes.example/soup/lentil-soup
https://www.cooking.example/fr/42
https://museum.example/exhibitions/medieval-maps
https://www.history-museum.example/de/77
https://encyclopedia.example/wiki/Photosynthesis
https://en.encyclopedia.example/wiki/River_delta
https://forum.cycling.example/threads/2841
https://m.football.example/en/903
https://www.hospital.example/departments/cardiology
https://health.example/topics/vaccination
https://www.ministry.example/publications/budget-report
https://parliament.example/debates/2020/118
https://weather.example/forecast/north
https://maps.example/routes/coast-path
https://www.school.example/timetable
https://kids.science.example/experiments/volcano
https://shop.bookstore.example/fiction/novels
https://www.furniture.example/chairs/oak-chair
https://support.printer.example/drivers/manual.html
https://developer.browser.example/docs/css/grid
https://source-code.example/projects/parser/readme
https://journal.example/articles/10/1234
https://archive.example/letters/1891/17
https://www.orchestra.example/concerts/spring
https://theatre.example/tickets/hamlet
https://en.birdwatching.example/species/heron
https://www.train.example/timetables/express
https://airport.example/arrivals
https://m.languages.example/es/205
https://courses.example/algebra/lesson-12
https://podcast.example/episodes/88
https://www.architecture.example/en/512?page=2
https://astronomy.example/en/61#top
https://water.nature.example/rivers.html
https://stories.example/en/7/
https://www.photography.example/lenses/
https://poetry.example/authors/anonymous
https://www.farmers-market.example/vegetables
""".split()

BLOCKED = """
https://www.royal-roulette.example/tables/live
https://roulette-casino.example/welcome-bonus
https://m.blackjack-casino.example/deposit
https://mega-jackpot.example/register
https://slot-machines.example/bonus/spins
https://www.poker-room.example/high-roller
https://betting-tips.example/odds/tonight
https://sports-betting.example/deposit-bonus
https://bingo-bonus.example/jackpot
https://www.no-prescription.example/order/tablets
https://pharmacy-discount.example/order-online
https://discount-tablets.example/no-prescription
https://m.diet-pills.example/lose-weight-fast
https://miracle-diet.example/lose-weight
https://www.replica-watches.example/luxury/discount
https://replica-handbags.example/luxury
https://designer-replica.example/outlet
https://www.adult-dating.example/singles
https://singles-tonight.example/webcam
https://webcam-girls.example/live
https://m.adult-webcam.example/live/private
https://www.buy-followers.example/cheap
https://buy-backlinks.example/seo/package
https://seo-backlinks.example/buy
https://www.buy-reviews.example/package
https://popup-banner.example/redirect/click
https://banner-clicks.example/redirect
https://click-redirect.example/landing/offer
https://www.claim-your-prize.example/winner
https://lucky-winner.example/claim-prize
https://prize-winner.example/survey/gift-card
https://free-gift-card.example/survey
https://crypto-giveaway.example/double-your-coins
https://www.double-bitcoin.example/giveaway
https://instant-loans.example/no-credit-check
https://payday-loans.example/apply/instant
https://account-verify.example/login/suspended
https://www.verify-login.example/account/suspended
https://cracked-software.example/keygen/download
https://keygen-download.example/cracked
""".split()
